"""Runnable jobs over a folder of parquet tables.

Every job is a function ``job(spark, tables_dir, ...) -> DataFrame`` that
reads ``<tables_dir>/<table>.parquet``, builds one declarative plan and
returns it (or, for jobs that write, the written result read back).
"""
