WITH steps AS (
    SELECT sg_message_id, event, min(timestamp) AS first_at, max(timestamp) AS last_at,
           list_position(['processed', 'dropped', 'deferred', 'delivered', 'bounce', 'open',
                          'click', 'spamreport', 'unsubscribe', 'group_unsubscribe',
                          'group_resubscribe'], event) AS rank
    FROM mail_events_daily
    WHERE sg_message_id IS NOT NULL AND rank > 0
    GROUP BY sg_message_id, event
), messages AS (
    SELECT string_agg(event, '>' ORDER BY first_at, rank) AS path,
           (epoch_us(max(last_at)) - epoch_us(min(first_at))) / 1e6 AS span
    FROM steps
    GROUP BY sg_message_id
)
SELECT path, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
       avg(span) AS mean_span_seconds
FROM messages
GROUP BY path
