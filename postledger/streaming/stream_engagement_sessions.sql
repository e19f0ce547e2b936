WITH paused AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY email ORDER BY timestamp)
                          + INTERVAL 30 MINUTE AS after_pause
    FROM ({{timely_copies}})
    WHERE event IN ('open', 'click') AND email IS NOT NULL AND sg_event_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email ORDER BY timestamp) AS number
    FROM paused
)
SELECT email, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(DISTINCT sg_event_id) FILTER (event = 'open') AS open_count,
       count(DISTINCT sg_event_id) FILTER (event = 'click') AS click_count
FROM numbered
GROUP BY email, number
