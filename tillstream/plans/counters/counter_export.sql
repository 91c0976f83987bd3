SELECT 'speed:' || metric || ':' || kind || ':' || day::VARCHAR || ':' || dim AS counter_key,
       value,
       coalesce((epoch_us(expires_at) - epoch_us(TIMESTAMPTZ '2024-03-11 14:00:00+00') + 999999) // 1000000, -1) AS ttl_seconds
FROM {{live_counters}}
JOIN (VALUES ('revenue', 'category'), ('quantity', 'item'), ('orders', 'hour')) kinds (metric, kind) USING (metric)
