"""Queries over a folder of raw tables: each takes ``(spark, data_dir)`` and
returns a DataFrame.  DuckDB reference SQL for a query, where one exists,
sits beside it as a ``*_SQL`` constant over the raw table names."""
