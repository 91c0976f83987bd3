SELECT day, position, label AS hour, value::BIGINT AS orders FROM {{requested_metrics}} WHERE metric = 'orders'
