WITH checked AS (
    SELECT *, EXISTS (
        FROM mail_events_daily d
        WHERE d.sg_event_id = c.sg_event_id AND d.event_date = c.timestamp::DATE
    ) AS present
    FROM ({{event_copies}}) c
    WHERE sg_event_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT timestamp::DATE AS event_date, count(DISTINCT sg_event_id) AS raw_events,
       count(DISTINCT sg_event_id) FILTER (present) AS stored, raw_events - stored AS missing,
       count(DISTINCT sg_event_id)
           FILTER (NOT present AND publish_time::DATE - timestamp::DATE IN (0, 1)) AS missing_timely
FROM checked
GROUP BY event_date
