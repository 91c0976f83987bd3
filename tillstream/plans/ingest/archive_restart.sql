SELECT dt, hour, count(*) FILTER (arrival_ts < TIMESTAMPTZ '2024-03-05 12:30:00+00') AS first_run_lines, count(*) AS line_count
FROM {{json_messages}}
GROUP BY dt, hour
