"""Find near-duplicate embeddings with a sharded HNSW index.

Identical vectors are deduplicated to one representative, the ``original``. Each label's originals
are hash-partitioned into bounded shards, each shard's graph is built and materialized once, and
every vector queries every shard of its label.

A large group of near-duplicates does not fit in the search beam. Each graph is therefore split into
clusters (the ``clump`` column), the connected components of its high-similarity edges, and a search
that reaches a cluster makes all of its nodes candidates. Candidate pairs are verified in double
precision and counted in the task that finds them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickmart.llm.arrays import index_chunks, to_single_array
from clickmart.llm.hnsw import SmallWorld
from clickmart.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    cluster_by_links,
    union_sets,
)
from clickmart.llm.tables import deduplicate_by_key
from clickmart.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from clickmart.operators.joins import broadcast_if_small, lookup
from clickmart.session import materialize

_GRAPH_SCHEMA = "links array<array<int>>, clump bigint"
_QUERIES_PER_BATCH = 512
_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the approximate nearest neighbour search.

    Each shard search starts at width ``beam`` and doubles it until recall, measured against brute
    force, reaches ``target_recall``. The check samples ``audit_queries`` real queries and, as links
    may be rare, adds as many synthetic ones at exactly ``threshold`` similarity to shard vectors.
    """

    threshold: float = 0.93
    target_recall: float = 0.99
    audit_queries: int = 128
    shard_rows: int = 16_384
    degree: int = 12
    beam: int = 24
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.target_recall <= 1:
            raise ValueError(
                "The threshold and the target recall must lie above 0, up to 1"
            )
        if self.degree < 2 or min(self.beam, self.shard_rows, self.audit_queries) < 1:
            raise ValueError(
                "The degree must be at least 2, and the other sizes at least 1"
            )

    @property
    def reach(self) -> float:
        """Minimum similarity of two vectors linked to the same vector, minus a rounding margin."""
        return 2 * self.threshold**2 - 1 - 1e-4


DEFAULT_SEARCH_CONFIG = SearchConfig()


def embedding_components(
    embeddings_df: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Link and cluster vectors with the same ``label`` whose cosine similarity meets the threshold.

    Returns each ``vec_id`` with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (true for that id).

    Rows with a null label, or a null, empty, zero or non-finite ``embedding``, have no links.
    Identical vectors are all linked to each other, and shorter vectors are zero-padded. Rows with a
    null id are dropped, and duplicate ids keep the row whose vector sorts first. Other columns are
    ignored, and empty input gives empty output.
    """
    deduped_df = deduplicate_by_key(
        embeddings_df.select("vec_id", "label", "embedding"), "vec_id", "embedding"
    )
    originals_df = materialize(
        deduped_df.filter(col("label").isNotNull() & is_valid_vector(col("embedding")))
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("original"), count("*").alias("copies")),
        "originals",
    )

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, config)

    link_counts_df = (
        _build_shard_graphs(originals_df, config)
        .withColumn("other", explode(sequence(lit(0), col("shards") - 1)))
        .withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
        .groupBy("label", "low", "high")
        .applyInArrow(count_links, LINK_COUNTS_SCHEMA)
    )
    duplicated_df = broadcast_if_small(originals_df.filter("copies > 1"), "copied")
    members_df = lookup(
        deduped_df.withColumnRenamed("vec_id", "member"),
        duplicated_df,
        ["label", "embedding"],
    )
    return cluster_by_links(
        members_df, materialize(link_counts_df, "tallies")
    ).selectExpr(
        "member AS vec_id", "n_links", "least AS component_id", "member = least AS kept"
    )


def _build_shard_graphs(originals_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Materialize each original as a node with its ``shard``, per-layer ``links`` and ``clump``.

    ``links`` and ``clump`` hold row indices within the shard, which is sorted by the hash ``lot``.
    """
    num_shards = ceil(count("*") / config.shard_rows).alias("shards")
    shard_counts_df = originals_df.groupBy("label").agg(num_shards)
    id_hash = xxhash64(lit(config.seed), "original")
    nodes_df = lookup(
        originals_df, broadcast_if_small(shard_counts_df, "shard-counts"), ["label"]
    ).withColumns({"lot": id_hash, "shard": pmod(id_hash, "shards")})

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        vectors = normalize_rows(as_matrix(shard["embedding"])).astype(np.float32)
        graph = SmallWorld.build(vectors, config.degree, config.beam)
        links = [
            [layer[i] for layer in graph.layers if i < len(layer)]
            for i in range(len(shard))
        ]
        shard = shard.append_column(
            "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
        )
        return shard.append_column(
            "clump", pa.array(_cluster_nodes(graph, config.reach))
        )

    schema = StructType([*nodes_df.schema, *StructType.fromDDL(_GRAPH_SCHEMA)])
    return materialize(
        nodes_df.groupBy("label", "shard").applyInArrow(build_graph, schema), "graphs"
    )


def _cluster_nodes(graph: SmallWorld, min_similarity: float) -> np.ndarray:
    roots = np.arange(len(graph.vectors))
    for nodes in index_chunks(len(roots), _QUERIES_PER_BATCH):
        neighbours = graph.layers[0][nodes]
        is_similar = graph.cosines(graph.vectors[nodes], neighbours) >= min_similarity
        roots = union_sets(
            roots, nodes[np.nonzero(is_similar)[0]], neighbours[is_similar]
        )
    return roots


class _Shard:
    """One shard's HNSW graph, loaded from a sorted tile. ``rows`` maps its nodes to tile rows."""

    def __init__(
        self, tile: pa.Table, unit_vectors: np.ndarray, side: str, config: SearchConfig
    ):
        self.rows = np.flatnonzero(tile["shard"].to_numpy() == tile[side][0].as_py())
        self.units, self.clumps = (
            unit_vectors[self.rows],
            tile["clump"].to_numpy()[self.rows],
        )
        links = to_single_array(tile["links"].take(self.rows))
        layer_counts = links.value_lengths().to_numpy()
        offsets = links.offsets.to_numpy()[:-1]
        arrow_layers = (
            links.values.take(offsets[layer_counts > i] + i)
            for i in range(layer_counts.max())
        )
        layers = [
            layer.flatten().to_numpy().reshape(len(layer), -1) for layer in arrow_layers
        ]
        self._graph = SmallWorld(self.units.astype(np.float32), layers)
        self._search = config

    def nominations(self, query_shard: "_Shard") -> np.ndarray:
        """Return candidate pairs of a ``query_shard`` cluster and a cluster its nodes find here."""
        query_idx, clusters = self._reached(
            query_shard.units, self._audited_beam(query_shard.units)
        ).T
        return np.column_stack([query_shard.clumps[query_idx], clusters])

    def _reached(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return distinct (query index, cluster) pairs where the search finds a similar node."""
        pair_batches = []
        for batch in index_chunks(len(queries), _QUERIES_PER_BATCH):
            nodes, similarities = self._graph.search(
                queries[batch].astype(np.float32), beam
            )
            is_similar = similarities >= self._search.reach
            pair_keys = (
                batch[np.nonzero(is_similar)[0]] * len(self.rows)
                + self.clumps[nodes[is_similar]]
            )
            pair_batches.append(np.unique(pair_keys))
        return np.column_stack(np.divmod(np.concatenate(pair_batches), len(self.rows)))

    def _audited_beam(self, queries: np.ndarray) -> int:
        config = self._search
        sample = self._audit_sample(queries)
        is_link = sample @ self.units.T >= config.threshold - 1e-9
        sample = sample[is_link.any(axis=1)]
        is_link = is_link[is_link.any(axis=1)]
        beam = config.beam
        while beam < len(self.rows):
            is_retrieved = np.zeros_like(is_link)
            is_retrieved[tuple(self._reached(sample, beam).T)] = True
            recalls = (is_link & is_retrieved[:, self.clumps]).sum(
                axis=1
            ) / is_link.sum(axis=1)
            if recalls.mean() >= config.target_recall:
                break
            beam *= 2
        return beam

    def _audit_sample(self, queries: np.ndarray) -> np.ndarray:
        config = self._search
        rng = np.random.default_rng(config.seed)
        centres = rng.choice(self.units, config.audit_queries)
        orthogonal = rng.standard_normal(centres.shape)
        orthogonal -= centres * (orthogonal * centres).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        synthetic_queries = (
            config.threshold * centres + np.sqrt(1 - config.threshold**2) * orthogonal
        )
        return np.vstack([rng.choice(queries, config.audit_queries), synthetic_queries])


def _count_tile_links(tile: pa.Table, config: SearchConfig) -> pa.Table:
    """Count links between two shards, or within one. A pair counts if either side finds it."""
    tile = tile.sort_by("lot")
    unit_vectors = normalize_rows(as_matrix(tile["embedding"]))
    is_same_shard = tile["low"][0] == tile["high"][0]
    left = _Shard(tile, unit_vectors, "low", config)
    right = left if is_same_shard else _Shard(tile, unit_vectors, "high", config)
    forward_pairs = right.nominations(left)
    reverse_pairs = forward_pairs if is_same_shard else left.nominations(right)
    left_clusters, right_clusters = np.vstack([forward_pairs, reverse_pairs[:, ::-1]]).T

    counter = LinkCounter(tile)
    for left_nodes in index_chunks(
        len(left.rows), max(1, _PAIRS_PER_BATCH // len(right.rows))
    ):
        clusters, cluster_idx = np.unique(left.clumps[left_nodes], return_inverse=True)
        in_batch = np.isin(left_clusters, clusters)
        is_candidate = np.zeros((len(clusters), len(right.rows)), bool)
        is_candidate[
            np.searchsorted(clusters, left_clusters[in_batch]), right_clusters[in_batch]
        ] = True
        right_nodes = np.flatnonzero(is_candidate.any(axis=0)[right.clumps])
        is_link = is_candidate[np.ix_(cluster_idx, right.clumps[right_nodes])]
        is_link &= (
            left.units[left_nodes] @ right.units[right_nodes].T >= config.threshold
        )
        if is_same_shard:
            is_link &= left_nodes[:, None] < right_nodes
        rows, columns = np.nonzero(is_link)
        counter.add(left.rows[left_nodes[rows]], right.rows[right_nodes[columns]])
    return counter.table()
