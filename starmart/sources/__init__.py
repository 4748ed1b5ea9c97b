"""Readers and writers: Parquet, CSV, delimited text, SAS datasets and SQL views."""
