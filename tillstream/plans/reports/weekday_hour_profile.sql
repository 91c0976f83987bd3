WITH slots AS (SELECT (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour FROM range(168) week (slot))
SELECT weekday, hour, count(day) AS open_days, coalesce(sum(seen.orders), 0)::BIGINT AS orders,
       avg(seen.orders) AS mean_orders, coalesce(max(seen.orders), 0) AS peak_orders
FROM slots LEFT JOIN (SELECT *, isodow(day)::INTEGER AS weekday FROM {{hourly_orders}}) seen USING (weekday, hour)
GROUP BY weekday, hour
