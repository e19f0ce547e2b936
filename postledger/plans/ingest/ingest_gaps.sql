WITH neighbours AS (
    SELECT lag(publish_time) OVER (ORDER BY publish_time) AS gap_start, publish_time AS gap_end
    FROM (SELECT DISTINCT publish_time FROM mail_batches)
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       (SELECT count(DISTINCT message_id) FROM mail_batches
        WHERE publish_time >= gap_end
          AND publish_time < gap_end + INTERVAL 15 MINUTE) AS backlog_batches
FROM neighbours
WHERE gap_end > gap_start + INTERVAL 30 MINUTE
