"""Ready-to-run queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is never modified:
queries that write tables or files use their own scratch warehouse, so they are safe dry runs of
the underlying jobs. Constants ending in ``_SQL`` hold the equivalent DuckDB SQL, which the tests
use as the reference for each query's result.
"""
