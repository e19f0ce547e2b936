SELECT marketing_campaign_id, 'click_detail' AS event, url_path, min(url_query) AS url_query,
       date, days, count(*) AS count, count(DISTINCT email) AS uu,
       (sum(count(*)) OVER so_far)::BIGINT AS total_count,
       list_unique(flatten(list(list(email)) OVER so_far))::BIGINT AS total_uu
FROM ({{engagement_events}}) e
WHERE e.event = 'click'
GROUP BY marketing_campaign_id, url_path, date, days
WINDOW so_far AS (PARTITION BY marketing_campaign_id, url_path ORDER BY date)
