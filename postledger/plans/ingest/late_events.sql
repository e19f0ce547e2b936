SELECT event_date, count(*) AS events,
       count(*) FILTER (publish_time::DATE < event_date) AS early,
       count(*) FILTER (publish_time::DATE = event_date) AS same_day,
       count(*) FILTER (publish_time::DATE = event_date + 1
                        AND publish_time <= event_date + INTERVAL 32 HOUR) AS next_morning,
       count(*) FILTER (publish_time > event_date + INTERVAL 32 HOUR) AS late,
       max(floor((epoch_us(publish_time) - epoch_us(timestamp)) / 1e6))::BIGINT AS max_lag_seconds
FROM (SELECT *, timestamp::DATE AS event_date FROM ({{dedupe_first}}))
WHERE sg_event_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY event_date
