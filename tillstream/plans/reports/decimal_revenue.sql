WITH numbers AS (
    SELECT day, category, order_id,
           try_cast(source.doc ->> 'quantity' AS DECIMAL(38, 26)) AS units,
           try_cast(source.doc ->> 'unit_price' AS DECIMAL(38, 26)) AS price
    FROM {{decoded order_messages}}
    WHERE item_id IS NOT NULL AND category IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
      AND json_type(source.doc, 'quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(source.doc, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT day, category, sum(units::DECIMAL(19, 2) * price::DECIMAL(19, 2)) AS revenue,
       sum(units::DECIMAL(19, 2)) AS quantity, count(order_id) AS orders
FROM numbers
WHERE units IS NOT NULL AND price IS NOT NULL
GROUP BY day, category
