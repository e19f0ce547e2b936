SELECT message_id, subscription_name, publish_time, pt, octet_length(data) AS data_bytes
FROM mail_batches
WHERE publish_time <= '2024-06-08 15:00:00Z' AND (pt IS NULL OR pt::DATE = '2024-06-08')
