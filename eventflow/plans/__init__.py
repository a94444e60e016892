"""Batch jobs.  Each query function takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame; ``tables_dir`` holds the landed tables as ``<name>.parquet``."""
