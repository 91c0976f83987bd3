WITH judged AS (
    SELECT make_timestamp(epoch_us(arrival_ts))::DATE AS arrival_day,
           regexp_full_match(order_id, 'o-[0-9a-f]{12}') AS order_id,
           regexp_full_match(user_id, 'u-[0-9]+') AS user_id,
           regexp_full_match(item_id, 'i-[0-9]+') AS item_id,
           category IN ('meal', 'snack', 'drink') AS category,
           quantity BETWEEN 1 AND 3 AS quantity,
           unit_price > 0 AS unit_price,
           if(event_time IS NULL, NULL, day IS NOT NULL AND coalesce(hour < 24, false)) AS event_time
    FROM {{enriched order_events}}
)
SELECT arrival_day, field_name, count(*) AS row_count, count(*) FILTER (as_expected IS NULL) AS null_count,
       count(*) FILTER (NOT as_expected) AS unexpected_count
FROM judged UNPIVOT INCLUDE NULLS (
    as_expected FOR field_name IN (order_id, user_id, item_id, category, quantity, unit_price, event_time))
GROUP BY arrival_day, field_name
