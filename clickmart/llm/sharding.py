"""Deterministic shuffling into equal-sized shards, with a computable position for every row."""

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickmart.llm.arrays import splitmix64_mix
from clickmart.llm.numbering import section_count, with_rank

_ROUNDS = 8
_MAX_SECTIONS = 2**16
_SAMPLES_PER_SECTION = 4


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are fed
    back in until they are in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(
            row_numbers, lambda values: self._network(values, self._keys())
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        seeds = splitmix64_mix(np.full(_ROUNDS, self.seed % 2**64, np.uint64))
        return splitmix64_mix(seeds + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        shift = np.uint64(half_bits)
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> shift, values & mask
        for key in keys:
            left, right = right, left ^ (splitmix64_mix(right ^ key) & mask)
        return (right << shift) | left

    def _walk(
        self, numbers: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ordered by the integer ``key``, and a shuffled ``shard`` and ``slot``.

    Row number n maps to position p = ``FeistelPermutation(row count, seed).forward(n)``, which is
    slot p // num_shards of shard p % num_shards. Slots are therefore contiguous, shard sizes differ
    by at most one row, and the result is independent of partitioning. The permutation ignores row
    content, so duplicate texts are spread across shards.

    Every row gets a unique position, including duplicates, and empty input gives empty output. Null
    keys sort first, and ties are broken by a row hash. Other columns of any type are preserved,
    except that any with the same name as an output column is overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = df.drop("row_number", "shard", "slot")
    row_count = df.count()
    permutation = FeistelPermutation(row_count, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    section = _bucketize(col(key), _section_bounds(df, key, row_count))
    packed = df.select(struct("*").alias("row"), section.alias("section"))
    ranked = with_rank(packed, [], [col("row")[key], xxhash64(to_json("row"))])
    return ranked.withColumn("position", permute("rank")).selectExpr(
        "row.*",
        "rank AS row_number",
        f"int(position % {num_shards}) AS shard",
        f"position div {num_shards} AS slot",
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to a new directory, as ``shard=S/file=N`` sorted by slot.

    File N starts at slot N * ``rows_per_file``, so multiple tasks can write a large shard.
    """
    with_file = df.withColumn("file", expr(f"slot div {rows_per_file}"))
    ordered = with_file.repartition("shard", "file").sortWithinPartitions(
        "shard", "file", "slot"
    )
    ordered.write.partitionBy("shard", "file").parquet(path)


def _section_bounds(df: DataFrame, key: str, row_count: int) -> list[int]:
    """Sample boundaries for similar-sized key ranges. They affect load balance, not the result."""
    num_samples = _SAMPLES_PER_SECTION * min(section_count(df), _MAX_SECTIONS)
    keys = (
        df.select(key)
        .dropna()
        .filter(xxhash64(key) % (row_count // num_samples + 1) == 0)
    )
    return sorted(value for (value,) in keys.distinct().take(2 * num_samples))[
        ::_SAMPLES_PER_SECTION
    ]


def _bucketize(value: Column, bounds: list[int]) -> Column:
    """Count the sorted ``bounds`` that are <= ``value`` by binary search. Null maps to 0."""
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    bounds_array = _array_literal(bounds, "array<bigint>")

    def advance(index: Column, step: Column) -> Column:
        return index + when(
            get(bounds_array, index + step - 1) <= value, step
        ).otherwise(0)

    return coalesce(
        aggregate(_array_literal(steps, "array<int>"), lit(0), advance), lit(0)
    )


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)
