"""Helpers for filtering and normalizing the tracker's free-text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, trim


def is_non_empty(col_name: str) -> Column:
    """Check that a column is neither null nor empty, for use as a filter predicate."""
    return col(col_name) != ""


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return nullif(text, lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a free-text label, returning null if the result is empty."""
    return empty_as_null(lower(trim(text)))
