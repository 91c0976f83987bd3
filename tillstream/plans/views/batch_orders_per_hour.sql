SELECT day, hour, count(order_id) AS orders FROM {{valid_orders}} GROUP BY day, hour
