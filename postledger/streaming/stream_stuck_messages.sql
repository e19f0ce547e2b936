WITH copies AS (
    SELECT *,
           min(timestamp) FILTER (event = 'processed')
               OVER (PARTITION BY sg_message_id) AS processed_at,
           processed_at + INTERVAL 6 HOUR AS deadline
    FROM ({{timely_copies}})
    WHERE sg_message_id IS NOT NULL
)
SELECT sg_message_id, processed_at, deadline,
       count(DISTINCT timestamp) FILTER (event = 'deferred') AS deferrals
FROM copies
WHERE timestamp <= deadline AND deadline < (SELECT max(publish_time) FROM mail_batches)
GROUP BY ALL
HAVING count(*) FILTER (event IN ('delivered', 'bounce', 'dropped')) = 0
