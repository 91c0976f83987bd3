SELECT 'batch_revenue_by_category' AS view_name, count(DISTINCT (day, category)) AS row_count FROM revenue_versions
UNION ALL SELECT 'batch_top_items', count(DISTINCT (day, item_id)) FROM item_versions
UNION ALL SELECT 'batch_orders_per_hour', count(DISTINCT (day, hour)) FROM hour_versions
