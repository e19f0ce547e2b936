SELECT marketing_campaign_id, e.marketing_campaign_name, issue_date, email,
       date - issue_date AS days, date, timestamp, event, url,
       string_split(url, '?')[1] AS url_path, string_split(url, '?')[2] AS url_query
FROM ({{daily_range_scan}}) e JOIN ({{sent_campaigns}}) USING (marketing_campaign_id)
WHERE event IN ('open', 'click') AND days <= 7
