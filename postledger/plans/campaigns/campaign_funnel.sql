WITH reached AS (
    SELECT * FROM mail_events_daily
    WHERE sg_message_id IS NOT NULL AND marketing_campaign_id IS NOT NULL
    QUALIFY timestamp >= min(timestamp) FILTER (event = 'processed')
        OVER (PARTITION BY marketing_campaign_id, sg_message_id)
), after_delivery AS (
    SELECT * FROM reached
    QUALIFY timestamp >= min(timestamp) FILTER (event = 'delivered')
        OVER (PARTITION BY marketing_campaign_id, sg_message_id)
), after_open AS (
    SELECT * FROM after_delivery
    QUALIFY timestamp >= min(timestamp) FILTER (event = 'open')
        OVER (PARTITION BY marketing_campaign_id, sg_message_id)
), stages AS (
    SELECT *, 1 AS stage FROM reached
    UNION ALL SELECT *, 2 FROM after_delivery
    UNION ALL SELECT *, 3 FROM after_open
    UNION ALL SELECT *, 4 FROM after_open WHERE event = 'click'
)
SELECT marketing_campaign_id,
       count(DISTINCT sg_message_id) FILTER (stage = 1) AS processed,
       count(DISTINCT sg_message_id) FILTER (stage = 2) AS delivered,
       count(DISTINCT sg_message_id) FILTER (stage = 3) AS opened,
       count(DISTINCT sg_message_id) FILTER (stage = 4) AS clicked,
       opened / nullif(delivered, 0) AS open_rate,
       clicked / nullif(opened, 0) AS click_to_open_rate
FROM stages
GROUP BY marketing_campaign_id
