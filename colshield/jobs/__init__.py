"""Built-in jobs for the shop tables.

Every job is a function ``(spark, data_dir, work_dir=None) -> DataFrame``. It reads
``<data_dir>/<table>.parquet``, or a newer version in ``work_dir``, and writes only to ``work_dir``.
Each ``*_SQL`` constant is the DuckDB reference query for the job above it; the tests compare the job's
output against it.
"""
