"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds
``user_events.parquet``, ``wire_events.parquet`` and ``hourly_engagement.parquet``.
Jobs that write tables take an output folder, or make a fresh one under the
session's shared checkpoint folder.
"""
