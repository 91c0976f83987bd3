-- Typed orders with their instant and arrival as microseconds since the epoch.
SELECT *,
       quantity::HUGEINT * unit_price AS amount,
       epoch_us(arrival_ts) AS arrival,
       make_timestamp(epoch_us(arrival_ts))::DATE AS arrival_day,
       CASE WHEN NOT starts_with(event_time, '0000') AND regexp_full_match(
                event_time,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN epoch_us(try_cast(event_time AS TIMESTAMPTZ)) END AS instant
FROM order_events
