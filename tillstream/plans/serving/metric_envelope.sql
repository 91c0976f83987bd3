SELECT day::VARCHAR AS day,
       list({'category': label, 'revenue': value} ORDER BY position) FILTER (metric = 'revenue') AS revenue_data,
       coalesce(list({'item_id': label, 'quantity': value::BIGINT} ORDER BY position)
                FILTER (metric = 'quantity' AND position <= 5), []) AS item_data,
       list({'hour': label, 'orders': value::BIGINT} ORDER BY position) FILTER (metric = 'orders') AS hour_data
FROM {{requested_metrics}}
GROUP BY day
