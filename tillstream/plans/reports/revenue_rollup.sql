WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
           unnest([day, date_trunc('week', day)::DATE, date_trunc('month', day)::DATE, NULL]) AS period_start
    FROM {{valid_orders}}
)
SELECT grain, period_start, category, sum(amount)::BIGINT AS revenue, sum(quantity)::BIGINT AS quantity,
       count(order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM periods GROUP BY grain, period_start, ROLLUP (category)
