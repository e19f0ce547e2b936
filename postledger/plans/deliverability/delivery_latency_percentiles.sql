WITH latencies AS (
    SELECT lower(trim(string_split(min(email), '@')[2], ' ')) AS domain,
           floor((epoch_us(min(timestamp) FILTER (event = 'delivered'))
                  - epoch_us(min(timestamp) FILTER (event = 'processed'))) / 1e6)::BIGINT AS latency
    FROM mail_events_daily
    WHERE sg_message_id IS NOT NULL
    GROUP BY sg_message_id
    HAVING latency >= 0
)
SELECT domain, n AS messages, sorted[ceil(0.5 * n)::BIGINT] AS p50_seconds,
       sorted[ceil(0.9 * n)::BIGINT] AS p90_seconds, sorted[ceil(0.99 * n)::BIGINT] AS p99_seconds,
       sorted[n] AS max_seconds
FROM (SELECT domain, count(*) AS n, list_sort(list(latency)) AS sorted FROM latencies GROUP BY ALL)
