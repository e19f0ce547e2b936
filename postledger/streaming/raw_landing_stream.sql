SELECT message_id, subscription_name, publish_time, attributes, pt::DATE AS ingest_date,
       octet_length(data) AS data_bytes, sha256(data) AS data_sha256
FROM mail_batches
