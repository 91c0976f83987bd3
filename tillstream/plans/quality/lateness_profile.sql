SELECT arrival_day,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early' WHEN delay <= 60000000 THEN 'minute'
            WHEN delay <= 7200000000 THEN 'two_hours' WHEN delay <= 86400000000 THEN 'day' ELSE 'later' END AS band,
       count(*) AS row_count,
       count(*) FILTER (make_timestamp(instant)::DATE <> arrival_day) AS other_day_count,
       max(delay) AS max_delay_micros
FROM (SELECT *, arrival - instant AS delay FROM {{timed_orders}})
GROUP BY arrival_day, band
