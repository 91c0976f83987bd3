"""Built-in queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame; any other arguments are optional. Queries that
need an archive or a store create their own in the cluster's shared directory. Most have a companion `.sql`
file with the equivalent DuckDB query; see `tillstream.plans.statements`.
"""
