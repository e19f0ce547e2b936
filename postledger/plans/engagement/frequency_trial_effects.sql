WITH mail AS (
    SELECT lower(trim(email, ' ')) AS address, bool_or(event = 'open') AS opened
    FROM mail_events_daily
    WHERE address <> '' AND sg_message_id IS NOT NULL
      AND timestamp < (SELECT min(started_at) FROM frequency_trial)
    GROUP BY address, sg_message_id
    HAVING bool_or(event = 'delivered')
), readers AS (
    SELECT address, ['rare', 'occasional', 'regular', 'regular'][
               (3 * count_if(opened) // count(*))::INTEGER + 1
           ] AS kind
    FROM mail
    GROUP BY address
), outcomes AS (
    SELECT t.enrolment_id, weekly_mails, lower(trim(email, ' ')) AS address,
           count(DISTINCT event_id) FILTER (event = 'click') AS clicked,
           (count(*) FILTER (event IN ('unsubscribe', 'spamreport')) > 0)::INTEGER AS opted_out
    FROM frequency_trial t LEFT JOIN frequency_trial_events e
      ON e.enrolment_id = t.enrolment_id
     AND timestamp >= started_at AND timestamp < started_at + INTERVAL 672 HOUR
    GROUP BY ALL
), arms AS (
    SELECT coalesce(kind, 'unknown') AS reader, weekly_mails, count(*) AS enrolments,
           avg(clicked) AS clicks, var_samp(clicked) / count(*) AS click_variance,
           avg(opted_out) AS opt_outs, var_samp(opted_out) / count(*) AS opt_out_variance
    FROM outcomes LEFT JOIN readers USING (address)
    GROUP BY ALL
)
SELECT a.reader, a.weekly_mails, a.enrolments,
       a.clicks, (a.clicks - b.clicks) / (a.weekly_mails - b.weekly_mails) AS extra_clicks,
       sqrt(a.click_variance + b.click_variance) / (a.weekly_mails - b.weekly_mails)
           AS extra_clicks_error,
       a.opt_outs, (a.opt_outs - b.opt_outs) / (a.weekly_mails - b.weekly_mails) AS extra_opt_outs,
       sqrt(a.opt_out_variance + b.opt_out_variance) / (a.weekly_mails - b.weekly_mails)
           AS extra_opt_outs_error
FROM arms a ASOF LEFT JOIN arms b ON a.reader = b.reader AND a.weekly_mails > b.weekly_mails
