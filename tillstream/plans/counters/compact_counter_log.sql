SELECT metric, day, dim, value, expires_at, batch_id, written_at FROM {{live_counters}}
