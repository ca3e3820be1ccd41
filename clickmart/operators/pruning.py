"""Data-skipping filters that prune the stored history a micro-batch cannot affect."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros
from pyspark.sql.types import TimestampType

from clickmart.functions.times import DAY, floor_to

_MAX_CELLS = 10_000
_MAX_RANGES = 16


def micros_of(column: str) -> str:
    """Return the name of the epoch-microseconds column stored alongside a timestamp column.

    It is needed because the default Parquet timestamp encoding has no min/max statistics.
    """
    return f"_{column}_micros"


def batch_range_filter(
    batch: DataFrame, column: str, margin: int = 0, until: str | None = None
) -> Column:
    """Build a filter keeping at least the rows whose ``column`` is within ``margin`` of the batch.

    The column holds timestamps or day numbers. With ``until``, each row is an interval from
    ``column`` to that column. The filter is a few ranges, which Parquet scans check against their
    statistics. A single min-to-max range would prune too little, since nearly every batch has an
    outlier timestamp from an incorrect clock.
    """
    is_timestamp = isinstance(batch.schema[column].dataType, TimestampType)
    width, stored_name = (DAY, micros_of) if is_timestamp else (1, str)
    bucket = floor_to(unix_micros(column) if is_timestamp else col(column), width)
    buckets = sorted(
        row[0] for row in batch.select(bucket).dropna().distinct().take(_MAX_CELLS)
    )
    if len(buckets) == _MAX_CELLS:
        return lit(True)
    predicates = (
        f"{stored_name(until or column)} >= {first - margin}"
        f" AND {stored_name(column)} < {last + width + margin}"
        for first, last in _covering_ranges(buckets, width + 2 * margin)
    )
    return expr(" OR ".join([f"{stored_name(column)} IS NULL", *predicates]))


def _covering_ranges(values: list[int], min_gap: int) -> list[tuple[int, int]]:
    """Cover sorted values with at most ``_MAX_RANGES`` ranges by splitting at the widest gaps."""
    gaps = [(low, high) for low, high in pairwise(values) if high - low > min_gap]
    widest = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [*values[:1], *(bound for gap in widest for bound in gap), *values[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))
