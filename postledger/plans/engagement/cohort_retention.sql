WITH events AS (
    SELECT email, event, date_trunc('month', timezone('Asia/Tokyo', timestamp))::DATE AS month
    FROM mail_events_daily
), members AS (
    SELECT email, min(month) AS cohort_month
    FROM events
    WHERE event = 'delivered' AND email IS NOT NULL
    GROUP BY email
), member_months AS (
    SELECT *, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(month) FROM events))
    ))::INTEGER AS months_since
    FROM members
)
SELECT cohort_month, months_since, count(DISTINCT m.email) AS cohort_size,
       count(DISTINCT e.email) AS active, active / cohort_size AS retention
FROM member_months m LEFT JOIN (SELECT * FROM events WHERE event IN ('open', 'click')) e
  ON e.email = m.email AND e.month = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
