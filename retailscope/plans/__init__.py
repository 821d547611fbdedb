"""Runnable jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the landed tables as ``<name>.parquet``.
Jobs that save tables write them under the session's shared checkpoint folder
(see :func:`retailscope.sources.storage.work_root`), each run in a folder of
its own.
"""
