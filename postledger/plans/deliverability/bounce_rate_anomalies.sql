WITH days AS (
    SELECT domain, event_date, count(*) AS n, count(*) FILTER (event = 'bounce') AS b
    FROM ({{events_with_domain}})
    WHERE event IN ('delivered', 'bounce')
    GROUP BY ALL
)
SELECT d.domain, d.event_date, d.n AS attempts, d.b AS bounces,
       (sum(past.b) + 1) / (sum(past.n) + 2) AS baseline_rate,
       round((d.b - d.n * baseline_rate) / sqrt(d.n * baseline_rate * (1 - baseline_rate)),
             6) AS z_score,
       z_score > 3 AND d.b >= 3 AS anomalous
FROM days d JOIN days past
  ON past.domain = d.domain AND d.event_date - past.event_date BETWEEN 1 AND 28
GROUP BY d.domain, d.event_date, d.n, d.b
HAVING d.n >= 5 AND sum(past.n) >= 5
