WITH copies AS ({{timely_copies}})
SELECT c.sg_event_id, c.sg_message_id, c.timestamp AS clicked_at, max(d.timestamp) AS delivered_at,
       date_diff('second', delivered_at, clicked_at) AS seconds_to_click
FROM copies c LEFT JOIN copies d
  ON d.sg_message_id = c.sg_message_id AND d.event = 'delivered'
 AND d.timestamp BETWEEN c.timestamp - INTERVAL 168 HOUR AND c.timestamp
WHERE c.event = 'click' AND c.sg_event_id IS NOT NULL AND c.sg_message_id IS NOT NULL
GROUP BY c.sg_event_id, c.sg_message_id, c.timestamp
