"""Range join for nested and overlapping ranges, such as IP address blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from clickmart.operators.joins import materialize_and_check_size, salted_lookup
from clickmart.session import materialize

_MAX_IPV4_ADDRESS = 2**32 - 1
_CELL_BITS = 14


def address_segments(blocks: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Flatten blocks into disjoint segments, each with the attributes of its narrowest block.

    Ties are broken by the lowest ``block_id``. The address space is bucketed into fixed-size cells.
    No segment crosses a cell boundary, so ``cell`` is the join key here and in later lookups.
    """
    first_ip = greatest("first_ip", lit(0))
    last_ip = least("last_ip", lit(_MAX_IPV4_ADDRESS))
    cells = sequence(shiftright(first_ip, _CELL_BITS), shiftright(last_ip, _CELL_BITS))
    block_width = col("last_ip").cast("decimal(20)") - col("first_ip")
    cell_ranges = (
        blocks.filter(first_ip <= last_ip)
        .withColumn("cell", explode(cells))
        .groupBy(
            "cell",
            greatest(first_ip, shiftleft("cell", _CELL_BITS)).alias("part_start"),
            least(last_ip + 1, shiftleft(col("cell") + 1, _CELL_BITS)).alias(
                "part_end"
            ),
        )
        .agg(F.min(struct(block_width, "block_id", *attributes)).alias("block"))
    )
    boundaries = cell_ranges.select(
        "cell", explode(array("part_start", "part_end")).alias("start")
    )
    next_boundary = lead("start").over(Window.partitionBy("cell").orderBy("start"))
    return (
        boundaries.distinct()
        .withColumn("end", next_boundary)
        .join(cell_ranges, "cell")
        .filter("part_start <= start AND start < part_end")
        .groupBy("cell", "start", "end")
        .agg(F.min("block").alias("block"))
        .select("cell", "start", "end", *(f"block.{name}" for name in attributes))
    )


def with_block_attributes(
    df: DataFrame, address: Column, blocks: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add the attributes of the narrowest block containing each numeric address, or nulls if none.

    If the segments are small enough to broadcast, ``df`` is not shuffled. Otherwise, each distinct
    address is looked up once and joined back, with hot addresses salted to reduce skew.
    """
    segments, can_broadcast = materialize_and_check_size(
        address_segments(blocks, attributes), "segments"
    )
    df = df.withColumn("_address", address)
    if can_broadcast:
        return _join_segments(df, broadcast(segments), attributes).drop("_address")
    address_counts = materialize(df.groupBy("_address").count(), "addresses")
    address_lookup = _join_segments(address_counts.drop("count"), segments, attributes)
    return salted_lookup(df, address_lookup, ["_address"], address_counts).drop(
        "_address"
    )


def _join_segments(
    df: DataFrame, segments: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    join_condition = expr(
        f"shiftright(_address, {_CELL_BITS}) = segment.cell"
        " AND segment.start <= _address AND _address < segment.end"
    )
    joined = df.alias("row").join(segments.alias("segment"), join_condition, "left")
    return joined.select("row.*", *(f"segment.{name}" for name in attributes))
