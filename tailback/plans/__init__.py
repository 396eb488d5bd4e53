"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the written
data. A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL; the tests check that
both produce the same result.
"""
