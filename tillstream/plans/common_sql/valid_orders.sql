-- The typed orders that the metrics can use.
SELECT * FROM {{enriched order_events}}
WHERE item_id IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
