"""Predefined queries: functions that take ``(spark, data_dir)``, read the feeds and return a DataFrame.

Queries that write a table accept a ``destination``, which defaults to the shared scratch directory.
Each ``*_sql`` module holds the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
