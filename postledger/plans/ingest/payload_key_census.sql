WITH members AS (
    SELECT event, publish_time, element, unnest(list_distinct(json_keys(element))) AS json_key
    FROM ({{event_copies}})
)
SELECT event, json_key,
       CASE json_type(element -> json_key)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS copies, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       json_key IN ('sg_event_id', 'sg_message_id', 'timestamp', 'event', 'email', 'useragent',
                    'url', 'reason', 'status', 'attempt', 'category', 'marketing_campaign_id',
                    'marketing_campaign_name', 'marketing_campaign_version',
                    'marketing_campaign_split_id', 'sg_user_id') AS extracted
FROM members
GROUP BY ALL
