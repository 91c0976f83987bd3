SELECT source.dt AS dt, coalesce(reject_reason, 'counted') AS outcome, count(*) AS line_count
FROM {{decoded archive_lines}}
GROUP BY ALL
