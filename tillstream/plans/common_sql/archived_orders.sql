-- The valid orders in the archive, with the file that holds each.
SELECT * EXCLUDE (source, reject_reason), source.dt AS archive_dt, source.hour AS archive_hour, source.file_name AS file_name
FROM {{decoded archive_lines}}
WHERE reject_reason IS NULL
