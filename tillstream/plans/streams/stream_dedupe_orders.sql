SELECT * FROM order_events
WINDOW copies AS (PARTITION BY order_id, user_id, item_id, category, quantity, unit_price, event_time ORDER BY arrival_ts)
QUALIFY order_id IS NULL OR coalesce(epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER copies > 7200000000, true)
