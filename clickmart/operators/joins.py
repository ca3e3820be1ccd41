"""Join and union helpers that keep partitions balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickmart.session import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20

_ROWS_PER_SALT = 10_000
_MAX_SALTS = 4096
_MAX_SALTED_KEYS = 1000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    The join is null-safe. That also keeps it eligible for adaptive query execution (AQE), which
    broadcasts ``table`` if its runtime size allows and otherwise splits the skewed partitions of
    ``rows``. AQE can only split a join when both sides are freshly shuffled, and plain equality
    would reuse the partitioning of a ``table`` that was just grouped by the same keys.
    """
    aliases = {key: f"_wanted_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def shuffled_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup`` as a sort-merge join, never broadcasting either side.

    A broadcast is first collected on the driver. In a loop that happens on every iteration, so
    even small tables add up to many times their size in driver memory.
    """
    return lookup(rows, table.hint("merge"), keys, "inner")


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Run a left ``lookup`` that salts the hottest keys, given the row ``count`` per key.

    AQE detects skew from compressed partition sizes, so it underestimates partitions full of
    duplicates. The number of salted keys is capped; any key past the cap has under 0.1% of rows.
    """
    count = col("count")
    hot_keys = key_counts.filter(count > _ROWS_PER_SALT).orderBy(count.desc(), *keys)
    required_salts = least(ceil(count / _ROWS_PER_SALT), lit(_MAX_SALTS)).alias(
        "_salts"
    )
    hot_keys = broadcast(hot_keys.limit(_MAX_SALTED_KEYS).select(*keys, required_salts))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return lookup(df, hot_keys, keys).withColumn("_salt", salt).drop("_salts")

    # Salting by partition id spreads even identical rows, and is stable across task retries.
    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted_rows, replicated_table, [*keys, "_salt"]).drop("_salt")


def tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Partition two possibly skewed join inputs into tiles; return both and the tile join keys.

    A key that is hot on both sides has few input rows relative to its output, so AQE would not
    split it. Each side is instead hashed into buckets of about ``tile_rows`` rows and replicated,
    so that every left/right bucket pair forms its own tile. Each side is read more than once.
    """
    sides = {"_left": left, "_right": right}
    tagged = union_all(
        side.select(*keys, lit(1).alias(name)) for name, side in sides.items()
    )
    bucket_counts = (ceil(F.count(name) / tile_rows).alias(name) for name in sides)
    hot_keys = (
        tagged.groupBy(*keys).agg(*bucket_counts).filter("greatest(_left, _right) > 1")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        row_hash = xxhash64(to_json(struct(*sides[side].columns)))
        return (
            lookup(sides[side], hot_keys, keys)
            .fillna(1, list(sides))
            .filter(col(other_side) > 0)
            .withColumn(side, when(col(side) > 1, pmod(row_hash, side)).otherwise(0))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .repartition(num_partitions, *keys, *sides)
        )

    return (
        assign_tiles("_left", "_right"),
        assign_tiles("_right", "_left"),
        [*keys, *sides],
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 512
) -> DataFrame:
    """Inner join over ``tiles``, so that no single task generates all the pairs of a hot key."""
    left, right, tile_keys = tiles(left, right, keys, tile_rows)
    return left.join(right, tile_keys).drop(*tile_keys[len(keys) :])


def materialize_and_check_size(table: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Materialize a table and report whether its size as JSON is within the broadcast limit."""
    size_bytes = F.sum(octet_length(to_json(struct(*table.columns))))
    materialized, metrics = materialize_with_metrics(table, label, size=size_bytes)
    return materialized, (metrics["size"] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, label: str) -> DataFrame:
    """Materialize a table and add a broadcast hint if it is within ``MAX_BROADCAST_BYTES``."""
    materialized, is_small = materialize_and_check_size(table, label)
    return broadcast(materialized) if is_small else materialized


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
