SELECT delivery_id,
       first_value(delivery_id) OVER same_post AS original_id,
       row_number() OVER same_post - 1 AS replay_number,
       (epoch_us(received_at) - epoch_us(first_value(received_at) OVER same_post))
           // 1000000 AS seconds_after
FROM webhook_deliveries
WHERE signature <> '' AND signed_at <> '' AND body IS NOT NULL
WINDOW same_post AS (
    PARTITION BY endpoint, signature, signed_at, body ORDER BY received_at, delivery_id
)
QUALIFY replay_number > 0
