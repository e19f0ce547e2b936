SELECT message_id, pt, count(address) AS removed, count(*) - removed AS kept,
       coalesce(string_agg(sg_event_id, ',' ORDER BY position) FILTER (address IS NULL),
                '') AS kept_ids
FROM (SELECT DISTINCT message_id, pt, position, sg_event_id, email FROM ({{event_copies}}))
LEFT JOIN ({{requested_addresses}}) ON address = lower(trim(email, ' '))
GROUP BY message_id, pt
HAVING removed > 0
