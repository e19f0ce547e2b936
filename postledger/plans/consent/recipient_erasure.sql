SELECT event_date, count(*) AS rows_before, count(address) AS rows_erased,
       rows_before - rows_erased AS rows_after, count(DISTINCT address) AS addresses_erased
FROM mail_events_daily LEFT JOIN ({{requested_addresses}}) ON address = lower(trim(email, ' '))
GROUP BY event_date
