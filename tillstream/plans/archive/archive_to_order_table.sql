SELECT * EXCLUDE (file_name) REPLACE (try_cast(amount AS BIGINT) AS amount) FROM {{archived_orders}}
