WITH deferrals AS (
    SELECT sg_message_id, min(timestamp) AS deferred_at,
           max(TRY_CAST(attempt AS INTEGER))
               FILTER (regexp_full_match(attempt, '[0-9]{1,9}')) AS attempts
    FROM mail_events_daily
    WHERE event = 'deferred' AND sg_message_id IS NOT NULL
    GROUP BY sg_message_id
), endings AS (
    SELECT attempts, coalesce(event, 'unresolved') AS outcome,
           (epoch_us(timestamp) - epoch_us(deferred_at)) / 1e6 AS wait
    FROM deferrals d LEFT JOIN mail_events_daily e
      ON e.sg_message_id = d.sg_message_id AND timestamp >= deferred_at
     AND event IN ('delivered', 'bounce', 'dropped')
    QUALIFY row_number() OVER (PARTITION BY d.sg_message_id ORDER BY timestamp, event) = 1
)
SELECT attempts, outcome, count(*) AS messages, avg(wait) AS mean_wait_seconds
FROM endings
GROUP BY ALL
