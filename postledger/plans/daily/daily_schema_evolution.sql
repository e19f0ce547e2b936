WITH stored AS (
    FROM mail_events_daily WHERE event_date NOT BETWEEN '2024-06-01' AND '2024-06-10'
    UNION ALL BY NAME
    FROM ({{daily_backfill}})
), firsts AS (
    SELECT sg_event_id, timestamp, ip, asm_group_id,
           if(json_type(element -> 'response') IN ('ARRAY', 'OBJECT'), NULL, element ->> 'response')
               AS response,
           if(json_type(element -> 'smtp-id') IN ('ARRAY', 'OBJECT'), NULL, element ->> 'smtp-id')
               AS smtp_id
    FROM ({{event_copies}})
    QUALIFY row_number() OVER (
        PARTITION BY sg_event_id, timestamp
        ORDER BY publish_time, message_id, position, pt NULLS FIRST
    ) = 1
)
SELECT event_date, sg_event_id, timestamp, event, ip, response, smtp_id, asm_group_id
FROM stored LEFT JOIN firsts USING (sg_event_id, timestamp)
