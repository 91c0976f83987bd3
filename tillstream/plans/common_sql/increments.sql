-- What each valid order adds to its three counters.
SELECT 'revenue' AS metric, day, category AS dim, amount AS value, order_id, arrival_ts FROM $input
UNION ALL SELECT 'quantity', day, item_id, quantity, order_id, arrival_ts FROM $input
UNION ALL SELECT 'orders', day, printf('%02d', hour), 1, order_id, arrival_ts FROM $input
