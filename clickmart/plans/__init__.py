"""Batch jobs, organized by subject area.

Each job takes ``(spark, data_dir)``, reads tables from the data directory and returns a
DataFrame. Jobs that write tables also take an output ``work_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
