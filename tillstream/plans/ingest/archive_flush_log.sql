WITH flushed AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(arrival_ts))) + INTERVAL 1 MINUTE AS moment FROM {{json_messages}}
)
SELECT moment AT TIME ZONE 'UTC' AS flush_at, strftime(moment, '%Y-%m-%d') AS dt, strftime(moment, '%H') AS hour,
       count(*) AS line_count
FROM flushed GROUP BY moment
