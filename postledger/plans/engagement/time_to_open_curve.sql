WITH events AS (
    SELECT *, min(timestamp) FILTER (event = 'delivered') OVER (PARTITION BY sg_message_id) AS start
    FROM mail_events_daily
    WHERE sg_message_id IS NOT NULL AND timestamp < '2024-06-01 00:00:00Z'
), messages AS (
    SELECT if(count(marketing_campaign_id) > 0, 'campaign', 'other') AS kind,
           min(timestamp) FILTER (event = 'open' AND timestamp >= start) AS opened_at,
           (epoch_us(coalesce(opened_at, '2024-06-01 00:00:00Z')) - epoch_us(start))
               // 3600000000 AS hours
    FROM events
    WHERE start IS NOT NULL
    GROUP BY sg_message_id, start
), steps AS (
    SELECT kind, hours,
           (sum(count(*)) OVER (PARTITION BY kind ORDER BY hours DESC))::BIGINT AS at_risk,
           count(opened_at) AS opened
    FROM messages
    GROUP BY kind, hours
)
SELECT *, product(1 - opened / at_risk) OVER (PARTITION BY kind ORDER BY hours) AS unopened_share
FROM steps
WHERE opened > 0
