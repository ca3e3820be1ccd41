"""Structured Streaming jobs. Each is checkpointed and can be restarted at any time.

Each ``start_*`` function takes its topics and tables as arguments and returns the running query.
A companion function taking ``(spark, data_dir)`` runs that query on all available messages in a
data folder's topic and returns the stored output.
"""
