-- The distinct dates that are asked for.
SELECT DISTINCT day FROM {{dated_requests}} WHERE day IS NOT NULL
