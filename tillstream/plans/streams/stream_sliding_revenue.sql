WITH quarters AS (
    SELECT *, instant - (instant % 900000000 + 900000000) % 900000000 AS quarter_start, unnest(range(4)) AS back
    FROM {{timed_orders}}
    WHERE instant IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
)
SELECT make_timestamptz(quarter_start - back * 900000000) AS window_start, category, count(*) AS orders, sum(amount)::BIGINT AS revenue
FROM quarters GROUP BY window_start, category
