WITH days AS (SELECT DATE '2024-03-11' AS day), batch AS {{current_versions}}, speed AS {{live_counters}}
SELECT day, metric, position, label, value FROM {{merged_layers}} WHERE metric <> 'quantity' OR position <= 5
