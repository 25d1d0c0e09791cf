"""Predefined queries that run the operators and jobs, each a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<name>.parquet``. Any stored output is written to a new
folder under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, the constant after the
function holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
