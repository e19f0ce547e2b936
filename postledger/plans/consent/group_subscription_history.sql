WITH states AS (
    SELECT lower(trim(email, ' ')) AS address, asm_group_id, timestamp AS valid_from,
           if(bool_or(event = 'group_unsubscribe'), 'out', 'in') AS state
    FROM ({{event_copies}})
    WHERE event IN ('group_unsubscribe', 'group_resubscribe')
      AND address <> '' AND asm_group_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY address, asm_group_id ORDER BY valid_from)
)
SELECT address, asm_group_id, valid_from,
       lead(valid_from) OVER (PARTITION BY address, asm_group_id ORDER BY valid_from) AS valid_to,
       state
FROM changes
