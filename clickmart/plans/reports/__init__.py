"""Aggregation tables and rankings of traffic, merchandise and audience."""
