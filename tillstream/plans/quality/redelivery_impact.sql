WITH marked AS (
    SELECT *, order_id IS NULL OR row_number() OVER (
        PARTITION BY order_id, user_id, item_id, category, quantity, unit_price, event_time) = 1 AS is_first
    FROM {{valid_orders}}
)
SELECT day, category, count(*) AS deliveries, count(*) FILTER (is_first) AS distinct_orders,
       sum(amount)::BIGINT AS reported_revenue, (sum(amount) FILTER (is_first))::BIGINT AS clean_revenue,
       (reported_revenue - clean_revenue) / nullif(clean_revenue, 0) AS inflation
FROM marked GROUP BY day, category
