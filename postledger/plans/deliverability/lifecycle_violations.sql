WITH messages AS (
    SELECT sg_message_id, list(event) AS types, count(*) AS events,
           min(timestamp) AS first_event_at,
           min(timestamp) FILTER (event = 'delivered')
               < min(timestamp) FILTER (event = 'processed') AS reversed
    FROM mail_events_daily
    WHERE sg_message_id IS NOT NULL
    GROUP BY sg_message_id
), checked AS (
    SELECT sg_message_id, unnest([
        if(NOT list_has_any(types, ['processed']), 'no_processed', NULL),
        if(list_has_any(types, ['processed'])
           AND NOT list_has_any(types, ['delivered', 'bounce', 'dropped']), 'no_outcome', NULL),
        if(list_has_any(types, ['open', 'click'])
           AND NOT list_has_any(types, ['delivered']), 'engaged_undelivered', NULL),
        if(reversed, 'delivered_before_processed', NULL),
        if(list_has_any(types, ['delivered'])
           AND list_has_any(types, ['bounce', 'dropped']), 'conflicting_outcome', NULL)
    ]) AS rule, events, first_event_at
    FROM messages
)
SELECT * FROM checked WHERE rule IS NOT NULL
