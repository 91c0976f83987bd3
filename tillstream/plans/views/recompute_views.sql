WITH fresh AS MATERIALIZED {{archive_views}}
SELECT view_name, day, dim, revenue, quantity, orders, true AS refreshed FROM fresh
UNION ALL
SELECT view_name, day, dim, revenue, quantity, orders, false FROM {{current_versions}} ANTI JOIN fresh USING (metric, day, dim)
