-- Every stored row of the three views, one below the other.
SELECT 'revenue' AS metric, 'batch_revenue_by_category' AS view_name, day, category AS dim, revenue AS value,
       revenue, NULL::BIGINT AS quantity, orders, updated_at, run_id
FROM revenue_versions
UNION ALL
SELECT 'quantity', 'batch_top_items', day, item_id, quantity, NULL, quantity, NULL, updated_at, run_id FROM item_versions
UNION ALL
SELECT 'orders', 'batch_orders_per_hour', day, printf('%02d', hour), orders, NULL, NULL, orders, updated_at, run_id
FROM hour_versions
