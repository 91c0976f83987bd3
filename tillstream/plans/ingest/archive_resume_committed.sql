WITH lines AS (
    SELECT dt, hour, false AS is_new FROM archive_lines
    UNION ALL
    SELECT dt, hour, true FROM {{json_messages}} LEFT JOIN {{writer_positions}} USING (topic_partition)
    WHERE next_offset IS NULL OR topic_offset >= next_offset
)
SELECT dt, hour, count(*) FILTER (NOT is_new) AS old_lines, count(*) FILTER (is_new) AS new_lines
FROM lines GROUP BY dt, hour
