"""Exact co-occurrence counts for item pairs and triples, without self-joining large baskets.

Nearly all baskets are small, so generating their pairs has a bounded cost per entry. A crawler's
basket can contain the whole catalog, so each item instead gets a bitmap of the large baskets that
contain it, and a pair's count across large baskets is ``bit_count(a & b)``.

Pairs that occur in no small basket require candidate generation. If a pair needs n shared baskets,
both items must be in n - 1 baskets ranked before the last one they share (prefix filtering; Bayardo
et al., "Scaling Up All Pairs Similarity Search", 2007). Baskets are ranked largest first, so the
very largest generate no candidates. The rest compare bitmaps in bounded tiles. A tile emits only
pairs that can be in the result, and each pair is emitted only for its last shared basket.

Items are structs of ``support`` and ``id``. In a pair ``a`` sorts before ``b``, so it is the rarer.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_xor,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log2,
    map_from_entries,
    map_values,
    map_zip_with,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructType

from clickmart.operators.joins import lookup, salted_lookup, tiled_join, tiles
from clickmart.operators.ranking import top_per_group
from clickmart.operators.timeline import RunningAggregate, with_running_aggregates
from clickmart.session import materialize, materialize_with_metrics

MAX_SMALL_BASKET_SIZE = 256

_WORD_BITS = 64


@dataclass(frozen=True)
class Baskets:
    """Distinct (``basket``, ``item``) entries, split by basket size.

    ``bitmaps`` has one sparse bitmap per item, stored as a map from word index to bits. Both
    ``large`` and ``bitmaps`` are None when there are no large baskets.
    """

    small: DataFrame
    large: DataFrame | None
    bitmaps: DataFrame | None
    tile_rows: int

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        min_support: int,
        max_small_size: int = MAX_SMALL_BASKET_SIZE,
    ) -> "Baskets":
        """Build from (``basket``, ``id``) rows, dropping items below ``min_support``."""
        entries = entries.select("basket", "id").distinct()
        supports = entries.groupBy("id").agg(F.count("*").alias("support"))
        entries = lookup(
            entries, supports.filter(col("support") >= min_support), ["id"], "inner"
        )
        sizes = (
            entries.groupBy("basket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        entries = lookup(entries, sizes, ["basket"], "inner")
        is_large = col("size") > max_small_size
        entries, metrics = materialize_with_metrics(
            entries.select("basket", "size", struct("support", "id").alias("item")),
            "baskets",
            large=count_if(is_large),
        )
        large, bitmaps = (
            _with_bitmaps(entries.filter(is_large))
            if metrics["large"]
            else (None, None)
        )
        return cls(
            entries.filter(~is_large), large, bitmaps, tile_rows=4 * max_small_size
        )

    def frequent_pairs(self, a_needs: Column, b_needs: Column) -> DataFrame:
        """Return ``a``, ``b`` and the ``shared`` basket count for every frequent pair.

        ``a_needs`` and ``b_needs`` are the minimum counts, as expressions over the respective
        ``item``. The result may also include pairs below these thresholds.
        """
        if self.large is None:
            return self._counted()
        a, b = (
            self.large.withColumn("needs", min_count.cast("double")).filter(
                "before + 1 >= needs"
            )
            for min_count in (a_needs, b_needs)
        )

        def meets_threshold(
            counts: np.ndarray, left: pa.Table, right: pa.Table
        ) -> np.ndarray:
            return counts >= np.maximum.outer(
                left["needs"].to_numpy(), right["needs"].to_numpy()
            )

        return self._counted(self._nominees(a, b, meets_threshold).filter("a < b"))

    def closest_pairs(self, k: int) -> DataFrame:
        """Return ``shared`` basket counts for a superset of each item's top ``k`` pairs.

        Pairs are ranked by shared baskets (at least two), with ties broken by lowest id. Small
        baskets only add to a count, so the top pairs by large-basket count suffice as candidates.
        Within a large basket, items that also have the same preceding baskets differ only by id,
        so only the first ``k + 1`` of each such equivalence class need to be compared.
        """
        if self.large is None:
            return self._counted()
        repeated = self.large.filter("before > 0")
        representatives = top_per_group(
            repeated, ["number", "pattern"], ["item.id"], k + 1
        )

        def top_k_mask(counts: np.ndarray, *_: pa.Table) -> np.ndarray:
            mask = np.zeros(counts.shape, bool)
            np.put_along_axis(
                mask, np.argsort(-counts, kind="stable")[:, : k + 1], True, 1
            )
            return mask

        candidates = self._nominees(repeated, representatives, top_k_mask).filter(
            "a != b"
        )
        top_pairs = top_per_group(candidates, ["a"], [desc("shared"), "b.id"], k)
        return self._counted(
            top_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        )

    def triples(self, pairs: DataFrame) -> DataFrame:
        """Count ``shared`` baskets per triple (a, b, c) where ``pairs`` has both (a, b) and (a, c).

        A triple either occurs in a small basket, or both of its pairs must occur in a large one.
        """
        pairs = pairs.select("a", "b")
        small_pairs = lookup(self._small_pairs(), pairs, ["a", "b"], "left_semi")
        small_triples = _pairs_within(
            small_pairs.withColumnRenamed("b", "item"), ["basket", "a"], "b", "c"
        )
        if self.large is None:
            return self._counted(held=small_triples)
        large_pairs = materialize(
            self._in_large(pairs).filter("in_large > 0").select("a", "b"), "joint"
        )
        candidates = tiled_join(
            large_pairs, large_pairs.withColumnRenamed("b", "c"), ["a"], self.tile_rows
        )
        return self._counted(candidates.filter("b < c"), small_triples)

    def _small_pairs(self) -> DataFrame:
        return _pairs_within(self.small, ["basket"], "a", "b")

    def _counted(
        self, candidates: DataFrame | None = None, held: DataFrame | None = None
    ) -> DataFrame:
        """Compute total support for ``candidates`` and the small-basket itemsets in ``held``."""
        held = (self._small_pairs() if held is None else held).drop("basket")
        itemsets = held.withColumn("shared", lit(1))
        if candidates is not None:
            itemsets = itemsets.union(candidates.select(*held.columns, lit(0)))
        counts = itemsets.groupBy(held.columns).agg(F.sum("shared").alias("shared"))
        if candidates is None:
            return counts
        counts = self._in_large(materialize(counts, "itemsets"))
        return counts.selectExpr(*held.columns, "shared + in_large AS shared")

    def _in_large(self, itemsets: DataFrame) -> DataFrame:
        """Add ``in_large``, each itemset's support in large baskets. Expects materialized input."""

        def intersect_bitmaps(left: Column, right: Column) -> Column:
            return map_zip_with(
                left, right, lambda _, x, y: zeroifnull(x.bitwiseAND(y))
            )

        joined, bits = itemsets, None
        for name in itemsets.drop("shared").columns:
            bitmaps = self.bitmaps.toDF(name, f"{name}_bits")
            item_bits = col(f"{name}_bits")
            joined = salted_lookup(
                joined, bitmaps, [name], itemsets.groupBy(name).count()
            )
            bits = item_bits if bits is None else intersect_bitmaps(bits, item_bits)
        count = aggregate(
            map_values(bits), lit(0), lambda acc, word: acc + bit_count(word)
        )
        return joined.select(*itemsets.columns, zeroifnull(count).alias("in_large"))

    def _nominees(
        self, left: DataFrame, right: DataFrame, mask_fn: Callable[..., np.ndarray]
    ) -> DataFrame:
        """Generate the candidate pairs that ``mask_fn`` selects from each tile's count matrix.

        The matrix columns are sorted by item id.
        """

        def compare_bitmaps(
            key: tuple, left_tile: pa.Table, right_tile: pa.Table
        ) -> pa.Table:
            right_tile = right_tile.sort_by("id")
            counts = _shared_bits_up_to(
                key[0].as_py(), left_tile["bitmap"], right_tile["bitmap"]
            )
            rows, columns = np.nonzero(
                mask_fn(counts, left_tile, right_tile) & (counts > 0)
            )
            a = left_tile["item"].take(rows)
            b = right_tile["item"].take(columns)
            return pa.table({"a": a, "b": b, "shared": counts[rows, columns]})

        # Both sides come from one DataFrame, so re-alias their columns to disambiguate the cogroup.
        sides = (
            side.toDF(*side.columns).select("*", "item.id") for side in (left, right)
        )
        left_tiles, right_tiles, keys = tiles(*sides, ["number"], self.tile_rows)
        item_type = left.schema["item"].dataType
        schema = (
            StructType()
            .add("a", item_type)
            .add("b", item_type)
            .add("shared", LongType())
        )
        return (
            left_tiles.groupBy(keys)
            .cogroup(right_tiles.groupBy(keys))
            .applyInArrow(compare_bitmaps, schema)
        )


def _pairs_within(
    entries: DataFrame, group_cols: list[str], first_col: str, second_col: str
) -> DataFrame:
    """Generate all sorted item pairs per group. No group may be larger than a small basket."""
    return (
        entries.groupBy(group_cols)
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr(*group_cols, "items", f"posexplode(items) AS (place, {second_col})")
        .selectExpr(
            *group_cols, f"explode(slice(items, 1, place)) AS {first_col}", second_col
        )
    )


def _with_bitmaps(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the large-basket entries and each item's ``bitmap`` of those baskets.

    Each entry has its basket's ``number``, its item's bitmap, the count of the item's preceding
    baskets (``before``) and a hash of those baskets (``pattern``). Baskets are numbered by the
    order of magnitude of their size, largest first, and then by hash.
    """
    magnitude = floor(log2("size"))
    rank = shiftleft(63 - magnitude, 56) + shiftrightunsigned(xxhash64("basket"), 8)
    baskets = entries.select("basket", rank.alias("rank")).distinct()
    baskets = with_running_aggregates(
        baskets, [], ["rank", "basket"], 2**48, number=RunningAggregate(F.sum, lit(1))
    )
    entries = materialize(
        lookup(entries, baskets, ["basket"]).select("item", "number"), "numbered"
    )
    bitmaps = materialize(
        entries.groupBy("item", expr(f"number div {_WORD_BITS} AS word"))
        .agg(expr(f"bit_or(shiftleft(1L, int(number % {_WORD_BITS}))) AS bits"))
        .groupBy("item")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("bitmap")),
        "bitmaps",
    )
    prefixes = with_running_aggregates(
        entries,
        ["item"],
        order=["number"],
        width=2**12,
        before=RunningAggregate(F.sum, lit(1), inclusive=False),
        pattern=RunningAggregate(bit_xor, xxhash64("number"), inclusive=False),
    )
    return (
        materialize(lookup(prefixes.fillna(0, ["before"]), bitmaps, ["item"]), "large"),
        bitmaps,
    )


def _shared_bits_up_to(
    last_bit: int, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Count the common bits of each left/right bitmap pair; 0 if any is beyond ``last_bit``."""
    left_words = _by_word(left)
    right_words = _by_word(right)
    counts = np.zeros((len(left), len(right)), np.int64)
    has_later_overlap = np.zeros(counts.shape, bool)
    for word in left_words.keys() & right_words.keys():
        (rows, left_bits), (columns, right_bits) = left_words[word], right_words[word]
        overlap = left_bits[:, None] & right_bits
        cells = np.ix_(rows, columns)
        counts[cells] += np.bitwise_count(overlap)
        if (bits_in_range := last_bit + 1 - word * _WORD_BITS) < _WORD_BITS:
            has_later_overlap[cells] |= overlap >> np.uint64(max(bits_in_range, 0)) > 0
    return np.where(has_later_overlap, 0, counts)


def _by_word(bitmaps: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each word index to the rows that contain that word and their bits."""
    bitmaps = bitmaps.combine_chunks()
    rows = np.repeat(np.arange(len(bitmaps)), np.diff(bitmaps.offsets.to_numpy()))
    words = bitmaps.keys.to_numpy()
    bits = bitmaps.items.to_numpy().view(np.uint64)
    order = np.argsort(words, kind="stable")
    runs = np.split(order, np.flatnonzero(np.diff(words[order])) + 1)
    return {int(words[run[0]]): (rows[run], bits[run]) for run in runs if len(run)}
