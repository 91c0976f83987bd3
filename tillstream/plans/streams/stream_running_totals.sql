WITH counted AS MATERIALIZED {{valid_orders}}
SELECT metric, day, dim, sum(value)::BIGINT AS value FROM {{increments counted}} GROUP BY metric, day, dim
