-- The items that each user ordered on each day.
SELECT DISTINCT user_id, day, item_id FROM {{valid_orders}} WHERE user_id IS NOT NULL
