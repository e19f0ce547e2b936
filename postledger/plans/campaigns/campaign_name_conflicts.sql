SELECT marketing_campaign_id, marketing_campaign_name,
       count(*) OVER same_id AS names_of_id,
       count(*) OVER (PARTITION BY marketing_campaign_name) AS ids_of_name,
       count(*) AS events, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(*) FILTER (bool_or(event = 'processed')) OVER same_id > 1 AS multiplies_reports
FROM mail_events_daily
WHERE marketing_campaign_id IS NOT NULL AND marketing_campaign_name IS NOT NULL
GROUP BY marketing_campaign_id, marketing_campaign_name
WINDOW same_id AS (PARTITION BY marketing_campaign_id)
QUALIFY names_of_id > 1 OR ids_of_name > 1
