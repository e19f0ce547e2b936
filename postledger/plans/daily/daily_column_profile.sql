SELECT event, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value)) AS max_length
FROM mail_events_daily UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    sg_event_id, sg_message_id, email, useragent, url, reason, status, attempt, category,
    marketing_campaign_name, marketing_campaign_version, marketing_campaign_split_id
))
GROUP BY ALL
