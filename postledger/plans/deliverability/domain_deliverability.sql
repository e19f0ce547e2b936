SELECT domain, date_trunc('month', event_date)::DATE AS month,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'deferred') AS deferred,
       count(*) FILTER (event = 'bounce') AS bounce,
       count(*) FILTER (event = 'dropped') AS dropped,
       count(*) FILTER (event = 'spamreport') AS spamreport,
       count(*) FILTER (event = 'bounce' AND status LIKE '5%') AS hard_bounce,
       bounce / nullif(delivered + bounce, 0) AS bounce_rate,
       spamreport / nullif(delivered, 0) AS complaint_rate
FROM ({{events_with_domain}})
WHERE event IN ('delivered', 'deferred', 'bounce', 'dropped', 'spamreport')
GROUP BY domain, month
