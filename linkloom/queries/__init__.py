"""Predefined analytical queries for a single wiki. Each takes (spark, data_dir) and returns a DataFrame.

`data_dir` contains the tables defined in `linkloom.sources.tables`. Queries that write files or tables
use a new directory under `spark.checkpoint.dir`, then read the output back and return it. Each module
has a companion `*_sql` module with equivalent DuckDB queries for independent validation.
"""
