WITH broken AS (
    SELECT message_id, position,
           unnest(CASE WHEN json_type(element) <> 'OBJECT' THEN ['not_object'] ELSE [
               if(sg_event_id IS NULL, 'missing_id', NULL),
               if(timestamp IS NULL, 'bad_timestamp', NULL),
               if(timestamp > publish_time + INTERVAL 1 HOUR, 'future_timestamp', NULL),
               if(marketing_campaign_id IS NULL AND json_type(element -> 'marketing_campaign_id')
                  NOT IN ('NULL', 'ARRAY', 'OBJECT'), 'bad_integer', NULL),
               if(sg_user_id IS NULL AND json_type(element -> 'sg_user_id')
                  NOT IN ('NULL', 'ARRAY', 'OBJECT'), 'bad_integer', NULL),
               if(event IN ('processed', 'dropped', 'deferred', 'delivered', 'bounce', 'open',
                            'click', 'spamreport', 'unsubscribe', 'group_unsubscribe',
                            'group_resubscribe'), NULL, 'unknown_event'),
               if(contains(email, '@'), NULL, 'bad_email')
           ] END) AS rule
    FROM ({{event_copies}})
)
SELECT DISTINCT * FROM broken WHERE rule IS NOT NULL
