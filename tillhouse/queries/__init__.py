"""Predefined queries over a directory of export tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that exercise a job run it in a
new directory under ``spark.checkpoint.dir`` and return its output. Where a result can be expressed
in plain SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent, and the tests
compare the two.
"""
