WITH older AS MATERIALIZED (SELECT * FROM {{archived_orders}} WHERE archive_dt < '2024-03-07')
SELECT metric, day, dim, earlier.value AS old_value, later.value
FROM {{archive_views}} later LEFT JOIN {{fresh_views older}} earlier USING (metric, day, dim)
