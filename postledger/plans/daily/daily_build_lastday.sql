SELECT * EXCLUDE (message_id, position), timestamp::DATE AS event_date
FROM ({{parse_events}})
WHERE publish_time <= '2024-06-08 08:00:00Z'
  AND (pt IS NULL OR pt::DATE IN ('2024-06-07', '2024-06-08'))
QUALIFY event_date = '2024-06-07' AND row_number() OVER (
    PARTITION BY sg_event_id ORDER BY publish_time, message_id, position, pt NULLS FIRST
) = 1
