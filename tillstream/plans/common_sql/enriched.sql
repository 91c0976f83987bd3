-- Typed orders with their business day, business hour and amount.
SELECT *,
       CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(event_time, '0000')
            THEN try_cast(substr(event_time, 1, 10) AS DATE) END AS day,
       CASE WHEN regexp_full_match(substr(event_time, 12, 2), '[0-9]{2}')
            THEN try_cast(substr(event_time, 12, 2) AS INTEGER) END AS hour,
       quantity::HUGEINT * unit_price AS amount
FROM $input
