SELECT sg_event_id, count(*) AS copies, count(DISTINCT message_id) AS batches,
       count(DISTINCT publish_time::DATE) AS publish_days,
       min(publish_time) AS first_publish_time, max(publish_time) AS last_publish_time,
       count(DISTINCT (sg_message_id, timestamp, event, email, useragent, url, reason, status,
                       attempt, category, marketing_campaign_id, marketing_campaign_name,
                       marketing_campaign_version, marketing_campaign_split_id,
                       sg_user_id)) AS variants
FROM ({{event_copies}})
WHERE sg_event_id IS NOT NULL
GROUP BY sg_event_id
HAVING count(*) > 1
