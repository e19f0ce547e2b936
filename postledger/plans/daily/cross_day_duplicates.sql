SELECT sg_event_id, count(DISTINCT event_date) AS slices,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM mail_events_daily
WHERE sg_event_id IS NOT NULL
GROUP BY sg_event_id
HAVING first_date < last_date
