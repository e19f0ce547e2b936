WITH clicks AS (
    SELECT *, string_split(url, '?')[1] AS path FROM mail_events_daily WHERE event = 'click'
), judged AS (
    SELECT *, (
        SELECT count(DISTINCT path) >= 3 FROM clicks other
        WHERE other.sg_message_id = c.sg_message_id
          AND abs(epoch_us(other.timestamp) - epoch_us(c.timestamp)) <= 10000000
    ) AS suspect
    FROM clicks c
)
SELECT marketing_campaign_id, count(*) AS click_count, count(*) FILTER (suspect) AS suspect_count,
       count(DISTINCT email) AS click_uu, count(DISTINCT email) FILTER (NOT suspect) AS human_uu
FROM judged
GROUP BY ALL
