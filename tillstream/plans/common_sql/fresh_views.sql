-- The three views of some valid orders, one below the other.
SELECT 'revenue' AS metric, 'batch_revenue_by_category' AS view_name, day, category AS dim, sum(amount)::BIGINT AS value,
       sum(amount)::DOUBLE AS revenue, NULL::BIGINT AS quantity, count(order_id) AS orders
FROM $input GROUP BY day, category
UNION ALL
SELECT 'quantity', 'batch_top_items', day, item_id, sum(quantity)::BIGINT, NULL, sum(quantity)::BIGINT, NULL
FROM $input GROUP BY day, item_id
UNION ALL
SELECT 'orders', 'batch_orders_per_hour', day, printf('%02d', hour), count(order_id), NULL, NULL, count(order_id)
FROM $input GROUP BY day, hour
