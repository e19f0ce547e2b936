SELECT event_date, sg_event_id, timestamp, event, md5(email) AS mail_hashed,
       string_split(email, '@')[2] AS email_domain, marketing_campaign_id,
       string_split(url, '?')[1] AS url_path,
       regexp_replace(reason, '[^ \t\r\n]*@[^ \t\r\n]*', '<address>', 'g') AS reason_masked, status
FROM mail_events_daily
WHERE email NOT IN ('example@test.com', 'probe@test.example')
