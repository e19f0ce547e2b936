WITH written AS (
    SELECT email, marketing_campaign_id,
           string_split(array_to_string(string_split(split_part(url, '#', 1), '?')[2:], '?'),
                        '&') AS pieces,
           [[piece FOR piece IN pieces IF split_part(piece, '=', 1) = tag][1][length(tag) + 2:]
            FOR tag IN ['utm_source', 'utm_medium', 'utm_campaign']] AS raw
    FROM mail_events_daily
    WHERE event = 'click' AND url IS NOT NULL
), decoded AS (
    SELECT *, [
        nullif(lower(CASE
            WHEN contains(regexp_replace(value, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN value
            ELSE coalesce(try(url_decode(replace(value, '+', ' '))), value)
        END), '')
        FOR value IN raw
    ] AS tags
    FROM written
)
SELECT tags[1] AS utm_source, tags[2] AS utm_medium, tags[3] AS utm_campaign,
       count(*) AS click_count, count(DISTINCT email) AS click_uu,
       count(DISTINCT marketing_campaign_id) AS campaigns
FROM decoded
GROUP BY ALL
