"""Job entry points, each a function of (spark, data_dir), where data_dir holds the Parquet tables of `schemas.TABLES`.

Jobs that write use a new directory under the shared scratch directory, so a query never modifies its input. The
modules ending in `_sql` contain equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
