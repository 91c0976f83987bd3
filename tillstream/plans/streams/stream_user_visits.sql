WITH marked AS (
    SELECT user_id, instant, amount, instant - lag(instant) OVER (PARTITION BY user_id ORDER BY instant) > 1800000000 AS is_return
    FROM {{timed_orders}} WHERE instant IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
), numbered AS (SELECT *, count(*) FILTER (is_return) OVER (PARTITION BY user_id ORDER BY instant) AS visit FROM marked)
SELECT user_id, make_timestamptz(min(instant)) AS visit_start, make_timestamptz(max(instant)) AS visit_end,
       count(*) AS orders, sum(amount)::BIGINT AS revenue
FROM numbered GROUP BY user_id, visit
