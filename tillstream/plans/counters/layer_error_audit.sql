WITH counted AS MATERIALIZED (SELECT * FROM {{valid_orders}} WHERE arrival_ts < TIMESTAMPTZ '2024-03-11 14:00:00+00'),
marked AS (
    SELECT *, arrival_ts < TIMESTAMPTZ '2024-03-11 13:00:00+00' AS in_batch,
           expires_at > TIMESTAMPTZ '2024-03-11 14:00:00+00' AS is_live
    FROM {{increments_by_life counted}}
)
SELECT metric, day, dim,
       sum(value)::BIGINT AS true_value,
       sum(if(in_batch AND is_live, value, 0))::BIGINT AS double_counted,
       sum(if(in_batch OR is_live, 0, value))::BIGINT AS missed,
       sum(if(in_batch, value, 0) + if(is_live, value, 0))::BIGINT AS summed_value
FROM marked WHERE metric IN ('revenue', 'quantity') GROUP BY metric, day, dim
