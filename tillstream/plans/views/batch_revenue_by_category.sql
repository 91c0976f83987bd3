SELECT day, category, sum(amount)::DOUBLE AS revenue, count(order_id) AS orders FROM {{valid_orders}} GROUP BY day, category
