WITH offered AS (
    SELECT *, coalesce(pt, publish_time)::DATE - unnest([0, 1]) AS event_date
    FROM ({{parse_events}})
)
SELECT * EXCLUDE (message_id, position)
FROM offered
QUALIFY timestamp::DATE = event_date AND row_number() OVER (
    PARTITION BY event_date, sg_event_id ORDER BY publish_time, message_id, position, pt NULLS FIRST
) = 1
