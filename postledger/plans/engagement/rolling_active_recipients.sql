WITH active AS (
    SELECT email, timezone('Asia/Tokyo', timestamp)::DATE AS day,
           min(day) OVER (PARTITION BY email) AS first_day
    FROM mail_events_daily
    WHERE event IN ('open', 'click') AND email IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM active
)
SELECT date, count(DISTINCT email) FILTER (day = date) AS active_1d,
       count(DISTINCT email) FILTER (day > date - 7) AS active_7d,
       count(DISTINCT email) AS active_28d,
       count(DISTINCT email) FILTER (first_day = date) AS first_time
FROM calendar LEFT JOIN active ON day BETWEEN date - 27 AND date
GROUP BY date
