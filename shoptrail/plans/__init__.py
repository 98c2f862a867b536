"""Predefined queries over a directory of the shop's tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Where the result
can be expressed in SQL, a ``*_SQL`` constant next to the function provides a DuckDB reference
query, written for clarity rather than scale. The tests compare the two.
"""
