"""Batch jobs that read a directory of input tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that write files also take ``output``,
which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module, and the
tests compare their results.
"""
