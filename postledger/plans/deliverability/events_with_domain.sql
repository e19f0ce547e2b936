SELECT *, lower(trim(string_split(email, '@')[2], ' ')) AS domain FROM mail_events_daily
