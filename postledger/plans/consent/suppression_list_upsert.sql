WITH causes AS (
    SELECT lower(trim(email, ' ')) AS address, event, timestamp, message_id IS NULL AS in_history
    FROM (SELECT * FROM mail_events_daily UNION ALL BY NAME ({{parse_events}}))
    WHERE address <> '' AND timestamp IS NOT NULL
      AND (event IN ('spamreport', 'unsubscribe') OR event = 'bounce' AND status LIKE '5%')
)
SELECT address, first(event ORDER BY timestamp, event) AS cause,
       min(timestamp) AS suppressed_since, max(timestamp) AS last_event_at,
       CASE WHEN NOT bool_or(in_history) THEN 'inserted'
            WHEN cause = first(event ORDER BY timestamp, event) FILTER (in_history)
             AND suppressed_since = min(timestamp) FILTER (in_history)
             AND last_event_at = max(timestamp) FILTER (in_history) THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM causes
GROUP BY address
