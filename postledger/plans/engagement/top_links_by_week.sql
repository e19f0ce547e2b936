WITH ranked AS (
    SELECT date_trunc('week', timezone('Asia/Tokyo', timestamp))::DATE AS week_start,
           split_part(url, '?', 1) AS url_path,
           count(*) AS click_count, count(DISTINCT email) AS click_uu,
           click_count / sum(click_count) OVER (PARTITION BY week_start) AS share,
           (row_number() OVER (
               PARTITION BY week_start ORDER BY click_count DESC, click_uu DESC, url_path
           ))::INTEGER AS place
    FROM mail_events_daily
    WHERE event = 'click' AND url_path <> ''
    GROUP BY week_start, url_path
)
SELECT r.week_start, r.place, r.url_path, r.click_count, r.click_uu, r.share,
       earlier.place AS previous_place
FROM ranked r
LEFT JOIN ranked earlier ON earlier.url_path = r.url_path AND earlier.week_start = r.week_start - 7
WHERE r.place <= 10
