"""Runnable jobs.

Every job takes a Spark session and the input table directory and returns a DataFrame. Jobs that write
data also take ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding jobs, written for clarity
rather than scale. The tests compare job output against those queries.
"""
