SELECT *, CASE WHEN orders > 2 * usual + 10 THEN 'spike' WHEN usual > 2 * orders + 10 THEN 'dip' ELSE 'normal' END AS verdict
FROM (SELECT *, median(orders) OVER (PARTITION BY isodow(day), hour) AS usual FROM {{hourly_orders}})
