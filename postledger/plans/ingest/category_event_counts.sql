WITH events AS (
    SELECT event, email, element -> 'category' AS written
    FROM ({{event_copies}})
    WHERE sg_event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sg_event_id ORDER BY publish_time, message_id, position, pt NULLS FIRST
    ) = 1
), listed AS (
    SELECT event, email,
           list_distinct([
               item ->> '$'
               FOR item IN if(json_type(written) = 'ARRAY', written -> '$[*]', [written])
               IF json_type(item) = 'VARCHAR'
           ]) AS categories
    FROM events
)
SELECT category, event, count(*) AS events, count(DISTINCT email) AS uu
FROM (SELECT *, unnest(if(len(categories) > 0, categories, [NULL])) AS category FROM listed)
GROUP BY ALL
