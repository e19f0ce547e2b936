SELECT marketing_campaign_id, event, count(*) AS events, count(DISTINCT email) AS uu,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM ({{daily_range_scan}})
WHERE marketing_campaign_id IS NOT NULL AND event IS NOT NULL
GROUP BY ALL
