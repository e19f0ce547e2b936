SELECT message_id, coalesce(pt, publish_time)::DATE AS ingest_date,
       if(ingest_date < '2024-06-04', 'archive', 'live') AS tier, publish_time,
       count(*) OVER (PARTITION BY message_id) AS copies, sha256(data) AS data_sha256
FROM mail_batches
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY pt NULLS LAST) = 1
