-- The counters whose newest state has not expired.
SELECT * FROM counter_log
QUALIFY row_number() OVER (PARTITION BY metric, day, dim ORDER BY batch_id DESC) = 1
    AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-03-11 14:00:00+00')
