SELECT dt, hour, count(DISTINCT file_name) AS file_count, count(*) AS line_count,
       sum(strlen(value) + 1)::BIGINT AS byte_count, max(file_lines) AS largest_file_lines
FROM (SELECT *, count(*) OVER (PARTITION BY dt, hour, file_name) AS file_lines FROM archive_lines)
GROUP BY dt, hour
