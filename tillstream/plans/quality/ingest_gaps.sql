WITH neighbours AS (
    SELECT lag(arrival_ts) OVER (ORDER BY arrival_ts) AS gap_start, arrival_ts AS gap_end FROM order_messages
), gaps AS (SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS span FROM neighbours WHERE span > 600000000)
SELECT gap_start, gap_end, span // 1000000 AS gap_seconds, count(*) AS burst_messages
FROM gaps JOIN order_messages ON epoch_us(arrival_ts) >= epoch_us(gap_end) AND epoch_us(arrival_ts) < epoch_us(gap_end) + 60000000
GROUP BY gap_start, gap_end, span
