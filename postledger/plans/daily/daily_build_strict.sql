WITH runs AS (
    SELECT run_id, run_time, run_time::DATE - if(job = 'lastday', 1, 0) AS event_date
    FROM build_runs
    WHERE job IN ('today', 'lastday')
), scanned AS (
    FROM ({{event_copies}}) JOIN runs
      ON publish_time <= run_time AND (pt IS NULL OR pt::DATE BETWEEN event_date AND run_time::DATE)
), bad AS (
    SELECT run_id, count(DISTINCT place) AS bad_values, min(place) AS place
    FROM (
        SELECT *, {message_id: message_id, position: position, field: field} AS place
        FROM (
            SELECT *, unnest(['timestamp', 'marketing_campaign_id', 'sg_user_id']) AS field,
                   unnest([timestamp IS NULL, marketing_campaign_id IS NULL, sg_user_id IS NULL])
                       AS reads_as_null
            FROM scanned
        )
        WHERE reads_as_null AND json_type(element -> field) NOT IN ('ARRAY', 'OBJECT', 'NULL')
    )
    GROUP BY run_id
), sizes AS (
    SELECT run_id, count(*) FILTER (timestamp::DATE = event_date) AS size
    FROM (
        FROM scanned QUALIFY row_number() OVER (
            PARTITION BY run_id, sg_event_id
            ORDER BY publish_time, message_id, position, pt NULLS FIRST
        ) = 1
    )
    GROUP BY run_id
)
SELECT run_id, event_date, if(place IS NULL, 'written', 'refused') AS outcome,
       coalesce(bad_values, 0) AS bad_values, place.message_id AS bad_message_id,
       place.position AS bad_position, place.field AS bad_field,
       coalesce(last_value(if(place IS NULL, coalesce(size, 0), NULL) IGNORE NULLS)
                    OVER (PARTITION BY event_date ORDER BY run_time, run_id), 0) AS events
FROM runs LEFT JOIN bad USING (run_id) LEFT JOIN sizes USING (run_id)
