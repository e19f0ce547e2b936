SELECT marketing_campaign_id, marketing_campaign_name, event,
       min(date) AS issue_date, count(*) AS count
FROM ({{daily_range_scan}})
WHERE marketing_campaign_name IS NOT NULL
GROUP BY ALL
