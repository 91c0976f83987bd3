WITH counted AS MATERIALIZED {{valid_orders}}
SELECT metric, day, dim, created_at, expires_at, count(*) AS increments, sum(value)::BIGINT AS value
FROM {{increments_by_life counted}}
GROUP BY metric, day, dim, created_at, expires_at
