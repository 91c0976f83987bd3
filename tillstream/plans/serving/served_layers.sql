SELECT metric, day, dim, batch_value, speed_value, value FROM {{requested_metrics}}
