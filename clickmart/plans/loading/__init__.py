"""ETL jobs that curate raw events and messages, generate keys and load the star schema."""
