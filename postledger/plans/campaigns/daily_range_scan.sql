SELECT *, timezone('Asia/Tokyo', timestamp)::DATE AS date
FROM mail_events_daily
WHERE event_date BETWEEN '2023-06-27' AND '2024-05-28'
