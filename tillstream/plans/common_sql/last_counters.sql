-- The last life of every counter that some valid orders touch.
SELECT metric, day, dim, sum(value)::BIGINT AS value, expires_at
FROM {{increments_by_life $input}}
GROUP BY metric, day, dim, expires_at
QUALIFY expires_at = max(expires_at) OVER (PARTITION BY metric, day, dim)
