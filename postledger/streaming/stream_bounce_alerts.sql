WITH windowed AS (
    SELECT *, lower(trim(string_split(email, '@')[2], ' ')) AS domain,
           to_timestamp((epoch(timestamp)::BIGINT // 900 - unnest(range(4))) * 900) AS window_start
    FROM ({{timely_copies}})
    WHERE event IN ('delivered', 'bounce')
)
SELECT domain, window_start, count(DISTINCT sg_event_id) AS attempts,
       count(DISTINCT sg_event_id) FILTER (event = 'bounce') AS bounces,
       bounces / attempts AS bounce_rate, bounces >= 3 AND 5 * bounces >= attempts AS alert
FROM windowed
WHERE domain IS NOT NULL
GROUP BY domain, window_start
HAVING bounces > 0
