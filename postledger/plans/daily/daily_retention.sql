SELECT event_date, sg_user_id, marketing_campaign_id, event,
       if(event_date < '2024-04-01', 'archive', 'live') AS tier,
       count(*) AS events, count(DISTINCT email) AS uu
FROM mail_events_daily
GROUP BY ALL
