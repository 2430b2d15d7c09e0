"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``NAME.parquet``. Queries that run a job write to a new
scratch directory under ``spark.checkpoint.dir``; call the job directly to choose the output
location. Each ``*_sql`` module holds the DuckDB reference queries used to test the matching module.
"""
