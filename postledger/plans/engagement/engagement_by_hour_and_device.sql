SELECT isodow(timezone('Asia/Tokyo', timestamp))::INTEGER AS weekday,
       hour(timezone('Asia/Tokyo', timestamp))::INTEGER AS local_hour,
       CASE WHEN useragent ILIKE '%bot%' OR useragent ILIKE '%scanner%' THEN 'robot'
            WHEN useragent ILIKE '%proxy%' THEN 'proxy'
            WHEN useragent ILIKE '%tablet%' THEN 'tablet'
            WHEN useragent ILIKE '%mobile%' THEN 'mobile'
            WHEN useragent ILIKE '%desktop%' THEN 'desktop'
            ELSE 'unknown' END AS device,
       count(*) FILTER (event = 'open') AS open_count,
       count(*) FILTER (event = 'click') AS click_count, count(DISTINCT email) AS uu
FROM mail_events_daily
WHERE event IN ('open', 'click')
GROUP BY ALL
