WITH events AS (
    SELECT *, list_position(['processed', 'deferred', 'delivered', 'dropped', 'bounce'],
                            event) AS rank
    FROM (SELECT * FROM mail_events_daily UNION ALL BY NAME ({{parse_events}}))
    WHERE sg_message_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT sg_message_id, min(email) AS email, min(marketing_campaign_id) AS marketing_campaign_id,
       last(event ORDER BY timestamp, rank) FILTER (rank > 0) AS state,
       max(timestamp) FILTER (rank > 0) AS state_at,
       min(timestamp) FILTER (event = 'processed') AS processed_at,
       min(timestamp) FILTER (event = 'delivered') AS delivered_at,
       min(timestamp) FILTER (event = 'open') AS first_open_at,
       min(timestamp) FILTER (event = 'click') AS first_click_at
FROM events
GROUP BY sg_message_id
