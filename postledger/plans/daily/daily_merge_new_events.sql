WITH arrived AS (
    SELECT *, timestamp::DATE AS event_date
    FROM ({{event_copies}})
    WHERE sg_event_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sg_event_id, event_date
        ORDER BY publish_time, message_id, position, pt NULLS FIRST
    ) = 1
), inserted AS (
    SELECT * FROM arrived ANTI JOIN mail_events_daily USING (event_date, sg_event_id)
)
SELECT event_date, sg_event_id, timestamp, event, email, marketing_campaign_id, publish_time,
       'inserted' AS origin
FROM inserted
UNION ALL
SELECT event_date, sg_event_id, timestamp, event, email, marketing_campaign_id, publish_time,
       'stored'
FROM mail_events_daily SEMI JOIN inserted USING (event_date)
