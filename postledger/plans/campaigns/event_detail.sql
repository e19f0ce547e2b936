SELECT issue_date, marketing_campaign_id, marketing_campaign_name, event, url_path, url_query,
       date, days, count, uu, total_count, total_uu
FROM (({{daily_totals}}) UNION ALL ({{daily_click_totals}}))
JOIN ({{sent_campaigns}}) USING (marketing_campaign_id)
