WITH attempts AS (
    SELECT *, lower(trim(email, ' ')) AS address,
           max(timestamp) FILTER (event = 'delivered')
               OVER (PARTITION BY address) AS last_delivered_at
    FROM mail_events_daily
    WHERE address <> ''
)
SELECT address, last_delivered_at, count(DISTINCT event_date) AS bounce_days,
       min(timestamp) AS bouncing_since, last(status ORDER BY timestamp, status) AS last_status
FROM attempts
WHERE event = 'bounce' AND status LIKE '4%'
  AND (last_delivered_at IS NULL OR timestamp > last_delivered_at)
GROUP BY ALL
