"""Predefined queries with the signature ``query(spark, data_dir)`` over a directory of input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with the equivalent DuckDB SQL, which tests use as the reference implementation.
"""
