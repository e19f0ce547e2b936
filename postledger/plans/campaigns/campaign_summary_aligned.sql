WITH events AS (
    SELECT *, date <= min(date) OVER (PARTITION BY marketing_campaign_id) + 7 AS in_period
    FROM ({{daily_range_scan}})
    WHERE marketing_campaign_id IS NOT NULL
)
SELECT marketing_campaign_id,
       last(marketing_campaign_name ORDER BY timestamp, marketing_campaign_name)
           FILTER (marketing_campaign_name IS NOT NULL) AS marketing_campaign_name,
       min(date) AS issue_date,
       count(*) FILTER (event = 'processed') AS processed,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'deferred') AS deferred,
       count(*) FILTER (event = 'dropped') AS dropped,
       count(*) FILTER (event = 'bounce') AS bounce,
       count(*) FILTER (in_period AND event = 'open') AS open_count,
       count(*) FILTER (in_period AND event = 'click') AS click_count,
       count(DISTINCT email) FILTER (in_period AND event = 'open') AS open_uu,
       count(DISTINCT email) FILTER (in_period AND event = 'click') AS click_uu,
       open_uu / nullif(delivered, 0) AS open_rate,
       click_uu / nullif(delivered, 0) AS click_rate
FROM events
GROUP BY marketing_campaign_id
HAVING processed > 0
