WITH events AS (
    SELECT *, lower(trim(email, ' ')) AS address FROM mail_events_daily WHERE address <> ''
)
SELECT d.event_date, d.sg_event_id, d.address, d.marketing_campaign_id, d.timestamp AS delivered_at,
       o.timestamp AS opted_out_at, o.event AS opt_out_event
FROM events d JOIN events o ON o.address = d.address AND o.timestamp < d.timestamp
WHERE d.event = 'delivered' AND d.marketing_campaign_id IS NOT NULL
  AND o.event IN ('unsubscribe', 'spamreport')
QUALIFY row_number() OVER (
    PARTITION BY d.event_date, d.sg_event_id ORDER BY o.timestamp DESC, o.event
) = 1
