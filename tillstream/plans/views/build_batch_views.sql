SELECT view_name, day, dim, revenue, quantity, orders FROM {{archive_views}}
