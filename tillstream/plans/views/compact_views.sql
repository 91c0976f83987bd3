SELECT view_name, day, dim, revenue, quantity, orders, updated_at, run_id FROM {{current_versions}}
