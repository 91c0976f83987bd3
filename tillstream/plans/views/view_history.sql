WITH visible AS (
    SELECT * FROM {{all_versions}}
    QUALIFY row_number() OVER (PARTITION BY metric, day, dim, updated_at ORDER BY run_id DESC) = 1
), changes AS (
    SELECT * FROM visible
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY metric, day, dim ORDER BY updated_at)
)
SELECT metric, day, dim, updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to, run_id, value,
       value - lag(value) OVER in_time AS delta
FROM changes
WINDOW in_time AS (PARTITION BY metric, day, dim ORDER BY updated_at)
