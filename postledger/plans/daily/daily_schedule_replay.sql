WITH last_runs AS (
    SELECT run_id, run_time, run_time::DATE - if(job = 'lastday', 1, 0) AS event_date
    FROM build_runs
    WHERE job IN ('today', 'lastday')
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY run_time DESC, run_id DESC) = 1
), final_rows AS (
    SELECT event_date, email, publish_time
    FROM ({{event_copies}}) JOIN last_runs
      ON publish_time <= run_time AND (pt IS NULL OR pt::DATE BETWEEN event_date AND run_time::DATE)
    QUALIFY timestamp::DATE = event_date AND row_number() OVER (
        PARTITION BY run_id, sg_event_id ORDER BY publish_time, message_id, position, pt NULLS FIRST
    ) = 1
    UNION ALL
    SELECT event_date, email, publish_time
    FROM mail_events_daily ANTI JOIN last_runs USING (event_date)
)
SELECT event_date, run_id, count(publish_time) AS events, count(DISTINCT email) AS recipients,
       max(publish_time) AS last_publish_time
FROM final_rows FULL JOIN last_runs USING (event_date)
GROUP BY ALL
