SELECT metric, day, dim, kept.value AS stored_value, fresh.value::DOUBLE AS fresh_value,
       CASE WHEN stored_value IS NULL THEN 'missing' WHEN fresh_value IS NULL THEN 'stale'
            WHEN stored_value = fresh_value THEN 'same' ELSE 'differs' END AS status
FROM {{current_versions}} kept FULL JOIN {{archive_views}} fresh USING (metric, day, dim)
