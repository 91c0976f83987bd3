-- The order fields of each JSON value, and why it is rejected if it is.
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(value)) = 'OBJECT' THEN value END AS doc FROM $input
), fields AS (
    SELECT o AS source,
           doc ->> 'order_id' AS order_id, doc ->> 'user_id' AS user_id, doc ->> 'item_id' AS item_id,
           doc ->> 'category' AS category,
           CASE WHEN json_type(doc, 'quantity') LIKE '%BIGINT' THEN try_cast(doc ->> 'quantity' AS BIGINT) END AS quantity,
           CASE WHEN json_type(doc, 'unit_price') LIKE '%BIGINT' THEN try_cast(doc ->> 'unit_price' AS BIGINT) END AS unit_price,
           doc ->> 'event_time' AS event_time
    FROM objects o
)
SELECT *,
       CASE WHEN NOT coalesce(json_valid(source.value), false) THEN 'bad_json'
            WHEN source.doc IS NULL THEN 'not_object'
            WHEN item_id IS NULL OR category IS NULL OR event_time IS NULL
                 OR (source.doc ->> 'quantity') IS NULL OR (source.doc ->> 'unit_price') IS NULL THEN 'missing_field'
            WHEN quantity IS NULL OR unit_price IS NULL THEN 'bad_number'
            WHEN day IS NULL OR hour IS NULL THEN 'bad_time' END AS reject_reason
FROM {{enriched fields}}
