WITH counted AS MATERIALIZED (SELECT * FROM {{topic_orders}} WHERE arrival_ts >= TIMESTAMPTZ '2024-03-04 00:00:00+00')
SELECT * FROM {{last_counters counted}}
