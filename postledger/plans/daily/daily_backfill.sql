SELECT * EXCLUDE (message_id, position), timestamp::DATE AS event_date
FROM ({{dedupe_first}})
WHERE event_date BETWEEN '2024-06-01' AND '2024-06-10'
