WITH objects AS MATERIALIZED (
    SELECT row_number() OVER () AS line, dt, value AS doc FROM archive_lines WHERE try(json_type(value)) = 'OBJECT'
), fields AS (
    SELECT dt, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(field.type)
                WHEN regexp_full_match(field.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                ELSE 'decimal' END AS json_type
    FROM objects, json_each(doc) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY line, field.key)
)
SELECT field_name, json_type, count(*) AS line_count, min(dt) AS first_dt, max(dt) AS last_dt,
       (json_type = 'string' AND field_name IN ('order_id', 'user_id', 'item_id', 'category', 'event_time'))
           OR (json_type = 'integer' AND field_name IN ('quantity', 'unit_price')) AS declared
FROM fields GROUP BY field_name, json_type
