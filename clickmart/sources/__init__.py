"""Data sources and sinks: data folders, topics, Parquet tables and databases."""
