"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that
write tables or models use a scratch directory; use ``timbrel.plans`` for persistent output.
The ``*_sql`` modules reimplement queries in DuckDB SQL as an independent reference for the tests.
"""
