"""Complete jobs over a folder of landed tables.

Every job is a function ``(spark, data_dir, **options) -> DataFrame``; it
reads its tables from ``data_dir``, writes the outputs the job is meant to
produce (under ``spark.checkpoint.dir`` unless told otherwise) and returns
its result table.  Where a job's result can be stated in SQL, the module
holds that SQL as a constant (DuckDB dialect, tables as views by name); the
tests compare the job with it.
"""
