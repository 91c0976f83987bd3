-- Every served key of the requested days, with the items not yet cut.
WITH days AS {{requested_days}}, batch AS {{current_versions}}, speed AS {{live_counters}}
SELECT * FROM {{merged_layers}}
