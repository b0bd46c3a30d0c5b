"""Runnable jobs. Each takes a session and the input data directory, and returns a DataFrame.

Jobs that write tables also take ``warehouse_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``.
"""
