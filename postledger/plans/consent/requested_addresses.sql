SELECT DISTINCT lower(trim(email, ' ')) AS address
FROM erasure_requests
WHERE requested_at < '2024-06-10 00:00:00Z' AND address <> ''
