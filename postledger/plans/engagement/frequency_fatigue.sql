WITH messages AS (
    SELECT email, min(timestamp) FILTER (event = 'delivered') AS time, list(event) AS types
    FROM mail_events_daily
    WHERE sg_message_id IS NOT NULL AND email IS NOT NULL
    GROUP BY email, sg_message_id
    HAVING time IS NOT NULL
), loaded AS (
    SELECT types, count(*) OVER (
        PARTITION BY email ORDER BY epoch_us(time)
        RANGE BETWEEN 168 * 3600000000 PRECEDING AND 1 PRECEDING
    ) AS prior_messages
    FROM messages
)
SELECT prior_messages, count(*) AS messages,
       count(*) FILTER (list_has_any(types, ['open'])) AS opened,
       count(*) FILTER (list_has_any(types, ['click'])) AS clicked,
       count(*) FILTER (list_has_any(types, ['unsubscribe', 'spamreport'])) AS opted_out,
       opened / count(*) AS open_rate, opted_out / count(*) AS opt_out_rate
FROM loaded
GROUP BY prior_messages
