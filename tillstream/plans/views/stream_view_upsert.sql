SELECT metric, day, dim, value FROM {{archive_views}}
