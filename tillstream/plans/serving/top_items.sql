SELECT day, position, label AS item_id, value::BIGINT AS quantity
FROM {{requested_metrics}}
WHERE metric = 'quantity' AND position <= 5
