SELECT day, position, label AS category, value AS revenue FROM {{requested_metrics}} WHERE metric = 'revenue'
