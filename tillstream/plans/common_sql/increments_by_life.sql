-- The increments of some valid orders, each with the two-hour life of the counter that took it.
WITH RECURSIVE added AS MATERIALIZED {{increments $input}},
starts AS (
    SELECT metric, day, dim, min(arrival_ts) AS created_at FROM added GROUP BY ALL
    UNION ALL
    SELECT metric, day, dim, min(arrival_ts)
    FROM starts JOIN added USING (metric, day, dim)
    WHERE epoch_us(arrival_ts) >= epoch_us(created_at) + 7200000000
    GROUP BY metric, day, dim
)
SELECT a.*, s.created_at, make_timestamptz(epoch_us(s.created_at) + 7200000000) AS expires_at
FROM added a
ASOF JOIN starts s ON a.metric = s.metric AND a.day = s.day AND a.dim = s.dim AND a.arrival_ts >= s.created_at
