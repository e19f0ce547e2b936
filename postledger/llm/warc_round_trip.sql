WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BITSTRING::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[start:start + 4])::INTEGER + 1]
            FOR start IN range(1, 160, 5)],
           ''
       ) AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to,
       true AS is_intact
FROM payloads
