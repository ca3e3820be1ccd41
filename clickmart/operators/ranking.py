"""Top-N and share-of-total calculations that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number

from clickmart.operators.joins import lookup


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based rank in ``position``.

    Spark plans this as a window group limit: each task applies the limit locally before the
    shuffle, so even the largest group shuffles only ``top_n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= top_n)


def with_share(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add each row's fraction of its group's total ``amount_col``, for groups of any size."""
    totals = df.groupBy(*group_cols).agg(F.sum(amount_col).alias("_total"))
    shares = lookup(df, totals, group_cols).withColumn(
        output_col, col(amount_col) / col("_total")
    )
    return shares.drop("_total")


def nulls_last(*col_names: str) -> list[Column]:
    """Return struct fields that sort by the given columns in ascending order, with nulls last."""
    return [
        field
        for name in col_names
        for field in (
            isnull(name).alias(f"_lacks_{name}"),
            col(name).alias(f"_by_{name}"),
        )
    ]
