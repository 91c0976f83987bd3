SELECT day, item_id, sum(quantity)::BIGINT AS quantity FROM {{valid_orders}} GROUP BY day, item_id
