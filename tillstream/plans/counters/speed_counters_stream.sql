WITH counted AS MATERIALIZED {{topic_orders}}
SELECT * FROM {{last_counters counted}}
