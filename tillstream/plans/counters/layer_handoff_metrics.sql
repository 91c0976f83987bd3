WITH counted AS MATERIALIZED {{valid_orders}},
marked AS (SELECT *, arrival_ts < TIMESTAMPTZ '2024-03-11 12:00:00+00' AS in_batch FROM {{increments counted}}),
sides AS (
    SELECT metric, day, dim,
           sum(if(in_batch AND (metric <> 'orders' OR order_id IS NOT NULL), value, 0))::BIGINT AS batch_value,
           sum(if(in_batch, 0, value))::BIGINT AS speed_value
    FROM marked GROUP BY metric, day, dim
)
SELECT *, batch_value + speed_value AS value FROM sides
