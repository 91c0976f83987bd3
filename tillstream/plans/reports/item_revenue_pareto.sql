SELECT item_id, row_number() OVER best_first AS position, revenue, (sum(revenue) OVER best_first)::BIGINT AS cumulative_revenue,
       sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT item_id, sum(amount)::BIGINT AS revenue FROM {{valid_orders}} GROUP BY item_id)
WINDOW best_first AS (ORDER BY revenue DESC, item_id)
