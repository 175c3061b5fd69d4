"""Report plans: each builds one report from billing DataFrames.

Every module offers the report as a function of DataFrames, a job of
``(spark, data_dir)`` that reads the tables, and, where a report's result can
be stated in plain SQL, that SQL for DuckDB as an independent check.
"""
