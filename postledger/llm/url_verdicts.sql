WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
parsed AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule,
       coalesce(rules.verdict, 'allow') AS verdict
FROM parsed AS page
LEFT JOIN rules
    ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
