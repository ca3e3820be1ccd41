"""Skew-resistant window calculations that avoid processing an entire key in one task.

A standard window sorts all rows of a key in one task, which fails when a bot generates a third of
the traffic. These operators split each key's timeline into fixed-width slices, process the slices
in parallel, and exchange only the data needed across slice boundaries.

Callers pre-aggregate to one row per key and position, so the width bounds the rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    isnotnull,
    lit,
    try_add,
    when,
)

from clickmart.functions.times import HOUR
from clickmart.session import ensure_materialized

_SLICE_COLUMN = "_slice"


def _slice_index(position: Column, width: int) -> Column:
    return call_function("div", position, lit(width))


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int,
    order: Sequence[str] = ("at",),
    slice_width_factor: int = 16,
) -> DataFrame:
    """Add window columns with a maximum lookback of ``reach``.

    The first ``order`` column must be the integer position. Rows within ``reach`` of the next slice
    are replicated into it, so only one shuffle is needed. The window may also include rows beyond
    the lookback; the expressions from ``build_columns`` must ignore them.
    """
    position = col(order[0])
    width = reach * slice_width_factor
    base_slice = _slice_index(position, width)
    overlap_slice = coalesce(
        _slice_index(try_add(position, lit(reach)), width), base_slice
    )
    slices = when(overlap_slice == base_slice, array(base_slice)).otherwise(
        array(base_slice, overlap_slice)
    )
    return (
        df.withColumn(_SLICE_COLUMN, explode(slices))
        .withColumns(
            build_columns(Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order))
        )
        .filter(col(_SLICE_COLUMN) == base_slice)
        .drop(_SLICE_COLUMN)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding rows, or its following rows if ``ahead``.

    ``combine`` must be able to merge partial aggregates, as ``F.max``, ``F.min`` and ``F.sum`` do.
    For an as-of lookup, take the maximum of a struct whose first field is the timestamp.
    """

    combine: Callable[[str], Column]
    value: Column
    ahead: bool = False
    inclusive: bool = True

    def over(
        self,
        col_name: str,
        partition_cols: Sequence[str],
        order: Sequence[str],
        inclusive: bool,
    ) -> Column:
        sort_direction = desc_nulls_first if self.ahead else asc_nulls_first
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(sort_direction, order)
        )
        frame_end = Window.currentRow if inclusive else -1
        return self.combine(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("at",),
    width: int = HOUR,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add unbounded running aggregates. The first ``order`` column must be the integer position.

    Each slice is first aggregated to one row. A window over these rows computes each slice's
    carry-over values, which are added to the slice as a row with a null position that sorts first.
    Both steps read ``df``, so it is materialized to avoid recomputation.
    """
    df = ensure_materialized(df, "timeline")
    position_col = order[0]
    partition_cols = [*keys, _SLICE_COLUMN]
    value_cols = {name: agg.value for name, agg in aggregates.items()}
    sliced = df.withColumns(
        {_SLICE_COLUMN: _slice_index(col(position_col), width), **value_cols}
    )
    slice_totals = sliced.groupBy(*partition_cols).agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )
    carry_over = slice_totals.withColumns(
        {
            name: agg.over(name, keys, [_SLICE_COLUMN], False)
            for name, agg in aggregates.items()
        }
    ).dropna("all", subset=list(aggregates))
    result_cols = {
        name: agg.over(name, partition_cols, order, agg.inclusive)
        for name, agg in aggregates.items()
    }
    return (
        sliced.unionByName(carry_over, allowMissingColumns=True)
        .withColumns(result_cols)
        .filter(isnotnull(position_col))
        .drop(_SLICE_COLUMN)
    )
