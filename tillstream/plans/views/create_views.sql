SELECT view_name, day, count(*) AS version_rows, count(DISTINCT dim) AS key_count, max(updated_at) AS last_updated_at
FROM {{all_versions}}
GROUP BY view_name, day
