"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write tables use a new
directory under `spark.checkpoint.dir` and never modify their inputs. Each module has a companion `_sql` module with
equivalent DuckDB SQL, which the tests use to compute expected results.
"""
