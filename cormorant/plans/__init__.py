"""Jobs: operators bound to concrete tables.

Every job is a function ``(spark, base_dir) -> DataFrame`` that reads the
Parquet tables stored under ``base_dir`` (``<base_dir>/<table>.parquet``).
Where a job's result can be stated in SQL, the module holds that SQL as a
constant next to the job; the tests run it in DuckDB and compare.
"""
