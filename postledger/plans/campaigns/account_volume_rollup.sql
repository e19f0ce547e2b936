WITH levelled AS (
    SELECT *, unnest(['campaign', 'month', 'account', 'total']) AS level,
           date_trunc('month', timezone('Asia/Tokyo', timestamp))::DATE AS local_month
    FROM mail_events_daily
)
SELECT level, if(level <> 'total', sg_user_id, NULL) AS sg_user_id,
       if(level IN ('campaign', 'month'), local_month, NULL) AS month,
       if(level = 'campaign', marketing_campaign_id, NULL) AS marketing_campaign_id,
       count(*) AS events,
       count(*) FILTER (event = 'processed') AS processed,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'bounce') AS bounce,
       count(DISTINCT email) FILTER (event = 'delivered') AS reached
FROM levelled
GROUP BY ALL
