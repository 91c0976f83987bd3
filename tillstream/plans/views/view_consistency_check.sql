SELECT day,
       coalesce(sum(orders) FILTER (metric = 'revenue'), 0)::BIGINT AS category_orders,
       coalesce(sum(orders) FILTER (metric = 'orders'), 0)::BIGINT AS hour_orders,
       max(run_id) FILTER (metric = 'revenue') AS revenue_run,
       max(run_id) FILTER (metric = 'quantity') AS item_run,
       max(run_id) FILTER (metric = 'orders') AS hour_run,
       category_orders = hour_orders AS orders_agree,
       coalesce(revenue_run = item_run AND item_run = hour_run, false) AS runs_agree
FROM {{current_versions}}
GROUP BY day
