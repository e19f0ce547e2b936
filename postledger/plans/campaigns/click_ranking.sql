SELECT c.issue_date, target_last_date, target_last_date - c.issue_date AS days,
       marketing_campaign_id, c.marketing_campaign_name, url_path,
       max(url_query) AS url_query, count(*) AS count, count(DISTINCT email) AS uu
FROM ({{engagement_events}}) JOIN ({{sent_campaigns}}) c USING (marketing_campaign_id)
WHERE event = 'click'
GROUP BY ALL
