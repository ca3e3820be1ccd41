"""Data quality audits for topics, events and the warehouse."""
