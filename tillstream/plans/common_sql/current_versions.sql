-- The newest version of every key.
SELECT * FROM {{all_versions}}
QUALIFY row_number() OVER (PARTITION BY metric, day, dim ORDER BY updated_at DESC, run_id DESC) = 1
