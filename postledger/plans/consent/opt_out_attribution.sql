WITH events AS (
    SELECT *, lower(trim(email, ' ')) AS address,
           min(timestamp) FILTER (event IN ('spamreport', 'unsubscribe')) OVER own AS left_at,
           min(timestamp) FILTER (event = 'spamreport') OVER own AS complained_at
    FROM mail_events_daily
    WHERE address <> ''
    WINDOW own AS (PARTITION BY address)
), mail AS (
    SELECT *, timestamp <= left_at AND row_number() OVER (
        PARTITION BY address, timestamp <= left_at
        ORDER BY timestamp DESC, marketing_campaign_id DESC
    ) = 1 AS last_straw
    FROM events
    WHERE event = 'delivered' AND marketing_campaign_id IS NOT NULL
)
SELECT marketing_campaign_id, count(DISTINCT address) AS reached,
       count(*) FILTER (last_straw) AS lost,
       count(*) FILTER (last_straw AND complained_at = left_at) AS complained,
       lost / reached AS loss_rate
FROM mail
GROUP BY marketing_campaign_id
