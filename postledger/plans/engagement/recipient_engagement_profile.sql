WITH events AS (
    SELECT *, max(timestamp) FILTER (event IN ('open', 'click'))
                  OVER (PARTITION BY email) AS last_engaged_at
    FROM mail_events_daily
    WHERE email IS NOT NULL
)
SELECT email, count(DISTINCT sg_message_id) FILTER (event = 'delivered') AS delivered,
       count(DISTINCT sg_message_id) FILTER (event = 'open') AS opened,
       count(DISTINCT sg_message_id) FILTER (event = 'click') AS clicked, last_engaged_at,
       count(DISTINCT sg_message_id) FILTER (
           event = 'delivered' AND (last_engaged_at IS NULL OR timestamp > last_engaged_at)
       ) AS ignored_streak,
       ignored_streak >= 5 AS inactive, cume_dist() OVER (ORDER BY opened) AS opened_percentile
FROM events
GROUP BY email, last_engaged_at
HAVING bool_or(event = 'delivered')
