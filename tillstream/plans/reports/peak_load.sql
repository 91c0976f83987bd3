WITH windows AS (
    SELECT make_timestamp(instant)::DATE AS day, make_timestamptz(instant) AS window_start,
           count(*) OVER (ORDER BY instant RANGE BETWEEN CURRENT ROW AND 899999999 FOLLOWING) AS orders
    FROM {{timed_orders}} WHERE instant IS NOT NULL
)
SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY day ORDER BY orders DESC, window_start) = 1
