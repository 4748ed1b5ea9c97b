"""Runnable jobs. Each takes ``(spark, input_root)``, where ``input_root`` holds the
raw tables as ``<name>.parquet``, and returns the job's result DataFrame.

Expected-result SQL (DuckDB dialect, over views named after the raw tables) sits
beside the jobs whose results SQL can state exactly; the test suite compares
the two.
"""
