WITH versions AS (
    SELECT marketing_campaign_id, marketing_campaign_version,
           count(DISTINCT d.email) AS recipients, count(DISTINCT o.email) AS openers
    FROM (SELECT * FROM mail_events_daily WHERE event = 'delivered') d
    LEFT JOIN (SELECT * FROM mail_events_daily WHERE event = 'open') o
        USING (marketing_campaign_id, marketing_campaign_version, email)
    WHERE marketing_campaign_id IS NOT NULL AND marketing_campaign_version IS NOT NULL
      AND d.email IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, first_value(marketing_campaign_version) OVER by_name AS control_version,
           first_value(recipients) OVER by_name AS m, first_value(openers) OVER by_name AS k,
           (openers + k) / (recipients + m) AS p
    FROM versions
    WINDOW by_name AS (PARTITION BY marketing_campaign_id ORDER BY marketing_campaign_version)
)
SELECT marketing_campaign_id, marketing_campaign_version, control_version, recipients, openers,
       openers / recipients AS open_rate,
       CASE WHEN marketing_campaign_version <> control_version AND p > 0 AND p < 1
            THEN (open_rate - k / m) / sqrt(p * (1 - p) * (1 / recipients + 1 / m)) END AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS significant
FROM compared
