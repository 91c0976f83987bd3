WITH placed AS (
    SELECT amount, instant - (instant % 3600000000 + 3600000000) % 3600000000 AS opens,
           opens + 10800000000 AS closes, arrival >= closes AS is_late
    FROM {{timed_orders}} WHERE instant IS NOT NULL AND amount IS NOT NULL
)
SELECT make_timestamptz(opens) AS hour_start,
       count(*) FILTER (NOT is_late) AS orders, sum(if(is_late, 0, amount))::BIGINT AS revenue,
       count(*) FILTER (is_late) AS late_orders, sum(if(is_late, amount, 0))::BIGINT AS late_revenue
FROM placed
WHERE closes <= (SELECT max(epoch_us(arrival_ts)) FROM order_events)
GROUP BY opens
