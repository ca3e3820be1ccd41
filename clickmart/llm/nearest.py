"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Vectors and queries are cogrouped, so neither side is broadcast. The shuffle key is a *region*, up
to 64 adjacent cells of one hash table. Each query is sent to a region once, with a bitmap of the
cells it probes. The tables scale with the data, skewed regions are salted on both sides into
tiles, unprobed regions are filtered out before the shuffle, and candidates are reranked exactly.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickmart.llm.arrays import lengths_to_offsets
from clickmart.llm.cross_polytope import CrossPolytopeHash
from clickmart.llm.reranking import TopKHits
from clickmart.llm.tables import deduplicate_by_key
from clickmart.llm.vectors import as_matrix, is_valid_vector
from clickmart.operators.joins import broadcast_if_small, lookup, union_all
from clickmart.operators.ranking import top_per_group
from clickmart.session import materialize, materialize_with_metrics

_log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_VISITS_SCHEMA = "visits array<struct<region:bigint,cells:bigint>>"
_MAX_REGION_CELLS = 64
_MIN_REGIONS_PER_TABLE = 4


class _Probes(NamedTuple):
    """The hash ``tables`` to search and the probe ``ranks`` in each; 0 is the vector's own cell."""

    tables: range
    ranks: range


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    target_recall: float = 0.96,
    audit_queries: int = 256,
    tables: int = 8,
    bucket_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and a double-precision ``score``; ties go to the smaller id. Every query gets ``k``
    neighbours, or all vectors if there are fewer. The probe count is the smallest that achieves
    ``target_recall`` against brute-force search on a sample of ``audit_queries`` queries.

    Rows with a null id, or a null, empty, zero or non-finite vector, are dropped. Rows are
    deduplicated by id, keeping the vector that sorts first, and short vectors are zero-padded.
    Other columns are ignored. The result is empty if either input is empty.
    """
    # Ties go to the smaller id, so keep only k copies of a vector, plus one for a self-match.
    candidates = top_per_group(
        _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1
    ).drop("position")
    metrics = {"count": count("*"), "dimension": F.max(size("embedding"))}
    vectors, vector_stats = materialize_with_metrics(candidates, "vectors", **metrics)
    queries, query_stats = materialize_with_metrics(
        _filter_valid_vectors(queries), "queries", **metrics
    )
    neighbours = _top_k_hits(
        vectors.selectExpr("vec_id AS query_id", "vec_id", "0D AS score").limit(0), k
    )
    if not vector_stats["count"] or not query_stats["count"]:
        return neighbours

    bits = max(1, round(math.log2(vector_stats["count"] / bucket_rows)))
    hasher = CrossPolytopeHash(
        max(vector_stats["dimension"], query_stats["dimension"]), tables, bits, seed
    )
    hashed_vectors = _with_visits(vectors, hasher, _Probes(range(tables), range(1)))
    index = _Index(hashed_vectors, hasher, k, bucket_rows)
    sample = queries.orderBy(xxhash64("vec_id", lit(seed)), "vec_id").limit(
        audit_queries
    )
    n_probes = index.probes_needed(sample.toArrow().sort_by("vec_id"), target_recall)

    # Search the first table alone: each query's k-th best score there is a lower bound that prunes
    # most hits from the other tables. After those, only queries with fewer than k hits continue.
    schedule = [
        _Probes(range(1), range(n_probes)),
        _Probes(range(1, tables), range(n_probes)),
    ][:tables]
    probes = schedule.pop(0)
    pending = queries.withColumn("floor", lit(None).cast("double"))
    while True:
        hits = index.search(pending, probes).unionByName(neighbours.drop("rank"))
        neighbours, round_stats = materialize_with_metrics(
            _top_k_hits(hits, k), "neighbours", served=count_if(col("rank") == k)
        )
        min_scores = neighbours.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        pending = queries.join(min_scores, "vec_id", "left")
        probes_done = probes.ranks.stop
        if schedule:
            probes = schedule.pop(0)
        elif (
            round_stats["served"] < query_stats["count"]
            and probes_done < hasher.buckets
        ):
            probes = _Probes(range(tables), range(probes_done, 4 * probes_done))
            pending = pending.filter("floor IS NULL")
        else:
            return neighbours


@dataclass(frozen=True)
class _Index:
    """LSH index of materialized vectors, whose ``visits`` column holds one cell per hash table."""

    rows: DataFrame
    hasher: CrossPolytopeHash
    k: int
    bucket_rows: int

    def probes_needed(self, sample: pa.Table, target_recall: float) -> int:
        """Return the probes per table needed to reach ``target_recall`` on the sampled queries."""
        ground_truth = self._true_neighbours(sample)
        if not len(ground_truth):
            return 1
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        true_cells = self.hasher.cells(
            as_matrix(ground_truth["embedding"], self.hasher.dimension)
        )[:, :, 0]
        queries = as_matrix(sample["embedding"], self.hasher.dimension)
        n_probes = 1
        while True:
            probed = enumerate(
                chain.from_iterable(self.hasher.in_turns(queries, n_probes))
            )
            n_found = sum(
                np.isin(true_cells[query_idx == i], cells).any(axis=1).sum()
                for i, cells in probed
            )
            if n_found >= min(target_recall, 1) * len(ground_truth):
                _log.info(
                    "%d probes reach %d of %d true neighbours",
                    n_probes,
                    n_found,
                    len(ground_truth),
                )
                return n_probes
            n_probes = math.ceil(n_probes * 1.2)

    def search(self, queries: DataFrame, probes: _Probes) -> DataFrame:
        """Return the top hits in each probed region that score at least the query's ``floor``."""
        k, dimension = self.k, self.hasher.dimension
        table_visits = F.slice("visits", probes.tables.start + 1, len(probes.tables))
        vector_side = self.rows.select("vec_id", "embedding", inline(table_visits))
        query_side = _with_visits(queries, self.hasher, probes)
        query_side = query_side.select(*queries.columns, inline("visits"))
        salt_counts = self._uneven(query_side, vector_side)

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            with_counts = (
                lookup(df, salt_counts, ["region"])
                .fillna(1, [salt_col, replica_col])
                .filter(f"{replica_col} > 0")
            )
            salted = with_counts.withColumn(
                salt_col, pmod(xxhash64("vec_id"), salt_col)
            )
            return salted.withColumn(
                replica_col, explode(sequence(lit(0), col(replica_col) - 1))
            )

        def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            return _search_tile(queries, vectors, k, dimension)

        tile_keys = ("region", "query_part", "vector_part")
        left = salt_and_replicate(query_side, "query_part", "vector_part").groupBy(
            *tile_keys
        )
        right = salt_and_replicate(vector_side, "vector_part", "query_part").groupBy(
            *tile_keys
        )
        return left.cogroup(right).applyInArrow(search_tile, _HITS_SCHEMA)

    def _uneven(self, query_side: DataFrame, vector_side: DataFrame) -> DataFrame:
        """Return each side's salt count for the regions that need zero or multiple tiles."""
        tile_rows = 2 * self.bucket_rows * _cells_per_region(self.hasher)
        combined = union_all(
            [
                query_side.selectExpr("region", "true AS asks"),
                vector_side.select("region"),
            ]
        )
        aggregates = (
            ceil(count_if(condition) / tile_rows).alias(name)
            for name, condition in (
                ("query_part", col("asks")),
                ("vector_part", isnull("asks")),
            )
        )
        salt_counts = (
            combined.groupBy("region")
            .agg(*aggregates)
            .filter("query_part * vector_part != 1")
        )
        return broadcast_if_small(salt_counts, "uneven-regions")

    def _true_neighbours(self, sample: pa.Table) -> pa.Table:
        """Return the embeddings of the sample's exact neighbours, found in one brute-force scan."""
        k, dimension = self.k, self.hasher.dimension
        sample = sample.append_column("floor", pa.nulls(len(sample), pa.float64()))

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_hits = TopKHits(sample, k, dimension)
            for batch in batches:
                top_hits.offer(np.arange(len(sample)), batch)
            yield from top_hits.table().to_batches()

        ground_truth = broadcast(
            _top_k_hits(
                self.rows.drop("visits").mapInArrow(scan_partition, _HITS_SCHEMA), k
            )
        )
        return (
            self.rows.join(ground_truth, "vec_id")
            .select("query_id", "embedding")
            .toArrow()
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    return vectors.filter(is_valid_vector(col("embedding")))


def _cells_per_region(hasher: CrossPolytopeHash) -> int:
    return min(_MAX_REGION_CELLS, max(1, hasher.buckets // _MIN_REGIONS_PER_TABLE))


def _with_visits(
    df: DataFrame, hasher: CrossPolytopeHash, probes: _Probes
) -> DataFrame:
    """Add ``visits``, each row's probed regions and cell bitmaps, and materialize the result."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["embedding"], hasher.dimension)
            for cells in hasher.in_turns(vectors, probes.ranks.stop):
                probed_cells = cells[:, probes.tables, probes.ranks.start :].reshape(
                    len(cells), -1
                )
                visits = _group_cells_by_region(probed_cells, _cells_per_region(hasher))
                yield batch[: len(cells)].append_column("visits", visits)
                batch = batch[len(cells) :]

    schema = StructType([*df.schema, *StructType.fromDDL(_VISITS_SCHEMA)])
    return materialize(df.mapInArrow(hash_batches, schema), "visits")


def _group_cells_by_region(cells: np.ndarray, region_size: int) -> pa.ListArray:
    """Return each row's sorted distinct regions, with a bitmap of its ``cells`` in each."""
    regions, bit_positions = np.divmod(np.sort(cells), region_size)
    is_region_start = np.diff(regions, prepend=-1) > 0
    bitmaps = np.bitwise_or.reduceat(
        1 << bit_positions.ravel(), np.flatnonzero(is_region_start)
    )
    visits = pa.StructArray.from_arrays(
        [regions[is_region_start], bitmaps], ["region", "cells"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_region_start.sum(axis=1)), visits
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct hits. Tasks prune the rest before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return each query's top ``k`` hits among the tile's vectors in the cells it probes."""
    top_hits = TopKHits(queries, k, dimension)
    probe_masks = queries["cells"].to_numpy()
    vector_cells = vectors["cells"].to_numpy()
    for cell in np.unique(vector_cells):
        top_hits.offer(
            np.flatnonzero(probe_masks & cell), vectors.filter(vector_cells == cell)
        )
    return top_hits.table()
