SELECT day, archive_dt, archive_hour, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM {{archived_orders}}
GROUP BY day, archive_dt, archive_hour
