SELECT marketing_campaign_id, event, '' AS url_path, '' AS url_query, date, days,
       count(*) AS count, count(DISTINCT email) AS uu,
       (sum(count(*)) OVER so_far)::BIGINT AS total_count,
       list_unique(flatten(list(list(email)) OVER so_far))::BIGINT AS total_uu
FROM ({{engagement_events}})
GROUP BY marketing_campaign_id, event, date, days
WINDOW so_far AS (PARTITION BY marketing_campaign_id, event ORDER BY date)
