WITH parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS value FROM ({{payload_texts}})
)
SELECT publish_time::DATE AS publish_date,
       CASE WHEN data IS NULL THEN 'missing'
            WHEN value IS NULL THEN 'malformed'
            WHEN json_type(value) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(value) = 0 THEN 'empty'
            ELSE 'ok' END AS payload_class,
       count(*) AS batches,
       sum(coalesce(octet_length(data), 0))::BIGINT AS bytes,
       sum(coalesce(json_array_length(value), 0))::BIGINT AS elements,
       count(*) FILTER (data IS NOT NULL AND try(decode(data)) IS NULL) AS invalid_utf8
FROM parsed
GROUP BY ALL
