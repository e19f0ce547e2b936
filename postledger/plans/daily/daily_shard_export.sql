SELECT strftime(event_date, '%Y%m%d') AS suffix, count(*) AS events,
       count(DISTINCT email) AS recipients,
       count(*) FILTER (url IS NULL) AS null_urls, count(*) FILTER (url = '') AS empty_urls,
       sum(strlen(concat(url, reason, marketing_campaign_name)))::BIGINT AS text_bytes,
       max(publish_time) AS last_publish_time
FROM mail_events_daily
WHERE event_date BETWEEN '2023-06-27' AND '2024-05-28'
GROUP BY ALL
