"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries call the operators and jobs with standard parameters. Any that write data use a new scratch directory.
Where a result is expressible in SQL, the matching ``*_sql`` module holds a DuckDB reference query used by the tests.
"""
