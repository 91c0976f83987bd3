WITH fresh AS (SELECT * FROM {{archive_views}} WHERE day BETWEEN DATE '2024-02-26' AND DATE '2024-03-03')
SELECT metric, day, dim, kept.value AS old_value, coalesce(fresh.value::DOUBLE, kept.value) AS value
FROM {{current_versions}} kept FULL JOIN fresh USING (metric, day, dim)
