SELECT timestamp, event, md5(email) AS mail_hashed, string_split(email, '@')[2] AS email_domain,
       sg_message_id, marketing_campaign_id, marketing_campaign_name, url, useragent, reason, status
FROM ({{daily_build_today}})
WHERE email NOT IN ('example@test.com', 'probe@test.example')
ORDER BY event NULLS FIRST, timestamp
