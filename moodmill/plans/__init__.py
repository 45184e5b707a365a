"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job give it new output directories in the shared scratch space. Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
