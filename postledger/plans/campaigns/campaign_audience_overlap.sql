WITH audiences AS (
    SELECT marketing_campaign_id AS id, email, count(*) OVER (PARTITION BY id) AS size
    FROM mail_events_daily
    WHERE event = 'delivered' AND marketing_campaign_id IS NOT NULL AND email IS NOT NULL
    GROUP BY id, email
), shares AS (
    SELECT a.id, b.id AS other, count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
    FROM audiences a JOIN audiences b ON a.email = b.email AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
)
SELECT id AS marketing_campaign_id,
       (row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, other))::INTEGER AS place,
       other AS other_campaign_id, shared, jaccard
FROM shares
QUALIFY place <= 5
