"""Named queries over a directory of Parquet tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. If a query
can be expressed in plain SQL, the corresponding ``*_sql`` module defines a DuckDB reference query
with the same name in uppercase, and the tests compare their results.
"""
