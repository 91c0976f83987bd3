-- All 24 hours of every day that has an order in one of them.
WITH counts AS (SELECT day, hour, count(*) AS orders FROM {{valid_orders}} WHERE hour < 24 GROUP BY ALL)
SELECT day, hour, coalesce(orders, 0) AS orders
FROM (SELECT day, unnest(range(24))::INTEGER AS hour FROM (SELECT DISTINCT day FROM counts))
LEFT JOIN counts USING (day, hour)
