-- The three views of the whole archive.
WITH archived AS MATERIALIZED {{archived_orders}}
SELECT * FROM {{fresh_views archived}}
