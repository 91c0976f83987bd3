WITH counted AS MATERIALIZED (SELECT * FROM {{topic_orders}} WHERE arrival_ts < TIMESTAMPTZ '2024-03-11 14:00:00+00'),
archived AS (SELECT * FROM counted WHERE arrival_ts < TIMESTAMPTZ '2024-03-11 13:00:00+00'),
days AS (SELECT DISTINCT day FROM counted),
batch AS {{fresh_views archived}},
speed AS MATERIALIZED (SELECT * FROM {{last_counters counted}} WHERE expires_at > TIMESTAMPTZ '2024-03-11 14:00:00+00')
SELECT metric, day, dim, batch_value, speed_value, value FROM {{merged_layers}} WHERE metric <> 'quantity' OR position <= 5
