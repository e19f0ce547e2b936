SELECT marketing_campaign_id, event, count(*) AS count, count(DISTINCT email) AS uu
FROM ({{engagement_events}})
GROUP BY ALL
