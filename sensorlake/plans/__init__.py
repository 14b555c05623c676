"""Runnable jobs: each function takes ``(spark, data_dir)``, reads the landed
tables below ``data_dir`` and returns the job's result DataFrame."""
