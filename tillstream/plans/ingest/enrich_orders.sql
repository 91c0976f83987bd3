SELECT *,
       item_id IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL AS is_valid
FROM (SELECT * REPLACE (try_cast(amount AS BIGINT) AS amount) FROM {{enriched order_events}})
