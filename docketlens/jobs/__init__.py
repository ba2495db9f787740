"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per table
(``cases.parquet``, ``outcomes.parquet``, ...). Jobs run an operator over the
whole tables with the dashboard's default choices; jobs that write tables
put them under the session's shared folder (``spark.checkpoint.dir``).
Where a job's result can be stated in SQL, the SQL sits beside it as a
constant, written for DuckDB with the tables registered as views.
"""
