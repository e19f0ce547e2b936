WITH failures AS (
    SELECT event, email, status,
           CASE WHEN reason IS NOT NULL THEN coalesce(array_to_string([
               if(contains(word, '@'), '<address>', regexp_replace(word, '[0-9]+', '#', 'g'))
               FOR word IN regexp_extract_all(lower(reason), '[^ \t\r\n]+')
           ], ' '), '') END AS template
    FROM mail_events_daily
    WHERE event IN ('bounce', 'dropped')
)
SELECT event, template, count(*) AS events, count(DISTINCT email) AS recipients,
       first(status ORDER BY frequency DESC, status) AS top_status,
       count(*) / sum(count(*)) OVER (PARTITION BY event) AS share
FROM (
    SELECT *, count(status) OVER (PARTITION BY event, template, status) AS frequency FROM failures
)
GROUP BY event, template
