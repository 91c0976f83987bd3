SELECT metric, day, dim, value FROM {{current_versions}} WHERE day IN {{requested_days}}
