"""End-to-end jobs that read, transform and write data, and the named queries built on them.

A named query takes ``(spark, data_dir)`` and returns a DataFrame. If its result can be expressed
in SQL, the equivalent DuckDB query is in the adjacent ``*_sql`` module.
"""
