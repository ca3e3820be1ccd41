"""Consecutive row numbering that scales to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def section_count(df: DataFrame) -> int:
    """Return a power-of-two section count that gives each shuffle partition a few sections."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 4 << n_partitions.bit_length()


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, a zero-based row number per group, ordered by ``section`` then ``order_by``.

    Each section is sorted separately and offset by the row count of the preceding sections, so no
    task has to sort a whole group. ``df`` is read twice. Its ``section`` and ``group_by`` columns
    must not contain nulls.
    """
    keys = [*group_by, "section"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy("section")
    )
    offsets = (
        df.groupBy(*keys)
        .count()
        .select(*keys, (running_count - col("count")).alias("rank"))
    )
    rank_in_section = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    )
    return df.join(offsets, keys).withColumn("rank", col("rank") + rank_in_section)
