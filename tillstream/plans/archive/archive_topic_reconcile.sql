WITH sent AS (
    SELECT order_id, count(*) AS topic_copies, min(source.arrival_ts) AS first_arrival
    FROM {{decoded order_messages}} WHERE order_id IS NOT NULL GROUP BY order_id
), kept AS (SELECT order_id, count(*) AS copies FROM {{decoded archive_lines}} GROUP BY order_id)
SELECT order_id, topic_copies, coalesce(copies, 0) AS archive_copies, first_arrival,
       CASE WHEN copies IS NULL THEN 'missing' WHEN copies < topic_copies THEN 'short' ELSE 'extra' END AS status
FROM sent LEFT JOIN kept USING (order_id)
WHERE copies IS DISTINCT FROM topic_copies
