-- One row per element of a payload array, with its typed fields.
WITH arrays AS (
    SELECT message_id, publish_time, pt,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS elements
    FROM ({{payload_texts}})
), elements AS (
    SELECT message_id, publish_time, pt,
           (generate_subscripts(elements, 1) - 1)::INTEGER AS position,
           coalesce(unnest(elements), 'null') AS element
    FROM arrays
), scalars AS (
    SELECT *,
           map_from_entries([
               (key, element ->> key)
               FOR key IN list_distinct(json_keys(element))
               IF json_type(element -> key) NOT IN ('ARRAY', 'OBJECT')
           ]) AS field
    FROM elements
), integers AS (
    SELECT *,
           map_from_entries([
               (entry.key, TRY_CAST(entry.value AS BIGINT))
               FOR entry IN map_entries(field)
               IF regexp_full_match(entry.value, '-?[0-9]+')
           ]) AS number
    FROM scalars
)
SELECT message_id, position,
       field['sg_event_id'] AS sg_event_id,
       field['sg_message_id'] AS sg_message_id,
       CASE WHEN number['timestamp'] BETWEEN 0 AND 253402300799
            THEN to_timestamp(number['timestamp']) END AS timestamp,
       field['event'] AS event,
       field['email'] AS email,
       field['useragent'] AS useragent,
       field['url'] AS url,
       field['reason'] AS reason,
       field['status'] AS status,
       field['attempt'] AS attempt,
       field['category'] AS category,
       number['marketing_campaign_id'] AS marketing_campaign_id,
       field['marketing_campaign_name'] AS marketing_campaign_name,
       field['marketing_campaign_version'] AS marketing_campaign_version,
       field['marketing_campaign_split_id'] AS marketing_campaign_split_id,
       number['sg_user_id'] AS sg_user_id,
       publish_time, pt,
       field['ip'] AS ip,
       number['asm_group_id'] AS asm_group_id,
       element
FROM integers
