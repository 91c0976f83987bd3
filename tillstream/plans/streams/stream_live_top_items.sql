WITH sides AS (
    SELECT day, item_id, quantity FROM {{valid_orders}}
    UNION ALL
    SELECT day, dim, quantity FROM {{current_versions}} WHERE metric = 'quantity'
), totals AS (SELECT day, item_id, sum(quantity)::BIGINT AS quantity FROM sides GROUP BY day, item_id)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY quantity DESC, item_id)::INTEGER AS position, item_id, quantity
FROM totals
QUALIFY position <= 5
