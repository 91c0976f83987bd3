-- Every served key in order, from the tables `days`, `batch` and `speed` of the enclosing statement.
WITH fixed AS (
    SELECT 'revenue' AS metric, day, unnest(['meal', 'snack', 'drink']) AS dim FROM days
    UNION ALL
    SELECT 'orders', day, printf('%02d', unnest(range(24))) FROM days
), looked_up AS (
    SELECT * FROM speed WHERE metric = 'quantity'
    UNION ALL
    SELECT * FROM speed SEMI JOIN fixed USING (metric, day, dim)
), served AS (
    SELECT metric, day, dim FROM fixed
    UNION SELECT metric, day, dim FROM batch WHERE metric <> 'orders'
    UNION SELECT metric, day, dim FROM looked_up
), summed AS (
    SELECT metric, day, dim, dim || if(metric = 'orders', ':00', '') AS label,
           coalesce(b.value, 0) AS batch_value, coalesce(s.value, 0) AS speed_value, batch_value + speed_value AS value
    FROM served JOIN days USING (day)
    LEFT JOIN batch b USING (metric, day, dim)
    LEFT JOIN looked_up s USING (metric, day, dim)
)
SELECT *, row_number() OVER (PARTITION BY metric, day ORDER BY if(metric = 'quantity', value, 0) DESC, dim)::INTEGER AS position
FROM summed
