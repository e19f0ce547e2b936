WITH zoned AS (
    SELECT *, unnest(['Asia/Tokyo', 'UTC', 'America/New_York']) AS time_zone,
           unnest([DATE '2024-05-28', DATE '2024-05-29', DATE '2024-05-28']) AS last_day
    FROM mail_events_daily
    WHERE marketing_campaign_id IS NOT NULL
), dated AS (
    SELECT *, timezone(time_zone, timestamp)::DATE AS date,
           min(date) FILTER (event = 'processed')
               OVER (PARTITION BY time_zone, marketing_campaign_id) AS issue_date
    FROM zoned
    WHERE event_date BETWEEN last_day - 336 AND last_day
), counted AS (
    SELECT *, if(date <= issue_date + period_days, event, NULL) AS counts_as
    FROM (SELECT *, unnest([1, 7, 28]) AS period_days FROM dated)
    WHERE issue_date IS NOT NULL
)
SELECT time_zone, period_days, marketing_campaign_id, issue_date,
       count(*) FILTER (counts_as = 'open') AS open_count,
       count(*) FILTER (counts_as = 'click') AS click_count,
       count(DISTINCT email) FILTER (counts_as = 'open') AS open_uu,
       count(DISTINCT email) FILTER (counts_as = 'click') AS click_uu
FROM counted
GROUP BY ALL
