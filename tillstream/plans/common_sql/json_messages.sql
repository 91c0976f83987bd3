-- The messages that belong in the archive, with the folder of their arrival.
SELECT *,
       strftime(make_timestamp(epoch_us(arrival_ts)), '%Y-%m-%d') AS dt,
       strftime(make_timestamp(epoch_us(arrival_ts)), '%H') AS hour
FROM order_messages
WHERE json_valid(value)
