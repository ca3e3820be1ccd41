"""Exact percentiles for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from clickmart.operators.joins import lookup
from clickmart.session import materialize_with_metrics


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    num_bins: int = 2**16,
) -> DataFrame:
    """Return the integer ``value_col`` at rank ceil(n * percent / 100) per key and ``percent``.

    ``counts`` has the ``count`` of each value per key; null values are ignored. It is scanned
    several times, so it should be cheap to read.

    Each percentile is bounded by a range of values. A pass builds a histogram of that range and
    keeps the bin containing the target rank, so a task never sorts more than ``num_bins`` rows of
    a group. Ranges with fewer rows than that are resolved in a single pass.
    """
    values = counts.select(*keys, col(value_col).alias("_value"), "count").dropna(
        subset="_value"
    )
    ranges = (
        values.groupBy(*keys)
        .agg(*_count_min_max_aggregates())
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("_rank", expr("(_rows * percent + 99) div 100"))
    )
    while True:
        ranges = _narrow_ranges(ranges, values, keys, num_bins)
        ranges, metrics = materialize_with_metrics(
            ranges, "ranges", open=expr("count_if(_low < _high)")
        )
        if not metrics["open"]:
            return ranges.select(*keys, "percent", col("_low").alias(value_col))


def _count_min_max_aggregates() -> list[Column]:
    return [
        F.sum("count").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _narrow_ranges(
    ranges: DataFrame, values: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    bin_width = f"IF(_rows <= {num_bins}, 1, (_high - _low) div {num_bins} + 1)"
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*keys, "percent").orderBy("_bin")
    )
    return (
        lookup(values, ranges, keys, "inner")
        .filter("_value BETWEEN _low AND _high")
        .groupBy(
            *keys, "percent", "_rank", expr(f"(_value - _low) div {bin_width} AS _bin")
        )
        .agg(*_count_min_max_aggregates())
        .withColumn("_rank", col("_rank") - (cumulative_rows - col("_rows")))
        .filter("_rank BETWEEN 1 AND _rows")
        .drop("_bin")
    )
