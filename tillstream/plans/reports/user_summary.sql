WITH bought AS (SELECT *, sum(quantity) OVER (PARTITION BY user_id, item_id) AS units FROM {{valid_orders}})
SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days, count(order_id) AS orders,
       sum(amount)::BIGINT AS revenue, first(item_id ORDER BY units DESC, item_id) AS favourite_item
FROM bought WHERE user_id IS NOT NULL GROUP BY user_id
