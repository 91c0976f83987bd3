SELECT *, count(*) OVER same_id AS copies,
       count(DISTINCT (user_id, item_id, category, quantity, unit_price, event_time)) OVER same_id > 1 AS conflicting
FROM order_events
WHERE order_id IS NOT NULL
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    same_id ORDER BY arrival_ts, event_time NULLS LAST, user_id NULLS LAST, item_id NULLS LAST,
                     category NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST) = 1
UNION ALL
SELECT *, 1, false FROM order_events WHERE order_id IS NULL
