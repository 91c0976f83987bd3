WITH totals AS (
    SELECT date_trunc('week', day)::DATE AS week_start, category, item_id, sum(quantity)::BIGINT AS quantity
    FROM {{valid_orders}} GROUP BY ALL
), charts AS (
    SELECT *, row_number() OVER (PARTITION BY week_start, category ORDER BY quantity DESC, item_id)::INTEGER AS position FROM totals
)
SELECT c.week_start, c.category, c.position, c.item_id, c.quantity, p.position AS previous_position
FROM charts c
LEFT JOIN charts p ON p.week_start = c.week_start - 7 AND p.category = c.category AND p.item_id = c.item_id
WHERE c.position <= 5
