SELECT *
FROM ({{parse_events}})
QUALIFY row_number() OVER (
    PARTITION BY sg_event_id ORDER BY publish_time, message_id, position, pt NULLS FIRST
) = 1
