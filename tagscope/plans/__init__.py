"""Predefined queries over a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` and writes any files to a new scratch
directory. If a query can be expressed in SQL, the sibling ``<topic>_sql`` module defines the
equivalent DuckDB statement as a constant named after the query in upper case.
"""
