"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables defined in ``iowarden.schema.TABLE_SCHEMAS``. Queries that write
output use a new temporary directory and return the data read back from it. Where a result can be
expressed in SQL, the matching ``*_sql`` module provides a DuckDB reference query, and the tests
compare the two.
"""
