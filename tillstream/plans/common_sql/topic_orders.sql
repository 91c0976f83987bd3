-- The valid orders in the topic, with their arrival time.
SELECT * EXCLUDE (source, reject_reason), source.arrival_ts AS arrival_ts
FROM {{decoded order_messages}}
WHERE reject_reason IS NULL
