"""Product catalog helpers. The catalog keeps every revision, but most jobs need only the latest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

UNKNOWN = "unknown"


def latest_value_per_key(
    catalog: DataFrame, key: Column | str, column: str
) -> DataFrame:
    """Return ``column`` from the latest revision per key, breaking ties by greatest value."""
    return catalog.groupBy(key).agg(
        F.max(struct("updated_at", column))[column].alias(column)
    )


def or_unknown(column: str) -> Column:
    """Replace nulls in a catalog attribute with 'unknown', for use as a grouping label."""
    return coalesce(column, lit(UNKNOWN)).alias(column)
