"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Documents with identical n-gram sets are first deduplicated to one representative, the ``original``.
Originals that share a band hash are candidates. Buckets can be huge, so candidate pairs are never
materialized: similar originals are grouped into bounded blocks, and each text is shuffled once per
block in which it has a candidate. Each tile (a pair of blocks) then compares the full n-gram sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from clickmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    splitmix64_mix,
)
from clickmart.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, cluster_by_links
from clickmart.llm.tables import deduplicate_by_key
from clickmart.llm.words import PhraseHasher, Words, text_slices
from clickmart.operators.joins import broadcast_if_small, lookup
from clickmart.session import materialize

_SIGNATURE_SCHEMA = "doc_id bigint, digest binary, size bigint, buckets array<bigint>"
# A block fits ``block_documents`` documents with this many n-grams each, or fewer longer ones.
_GRAMS_PER_DOCUMENT = 512
_GRAMS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for MinHash LSH.

    Two documents are linked if the Jaccard similarity of their sets of lowercased word n-grams
    (n = ``words``) is at least ``threshold``. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs more often. Pairs below it are never linked.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "Needed: words >= 1, 0 < threshold <= 1 and 0 < recall < 1"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) that meet ``recall``, maximizing rows to reduce false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes are too few for this threshold and recall"
        )


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def jaccard_clusters(
    documents_df: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    block_documents: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns each ``doc_id`` with ``n_links`` (the number of directly linked documents),
    ``class_id`` (the minimum id in its connected component) and ``kept`` (true for that id).

    A text shorter than one n-gram is treated as a single n-gram, so it links only to its
    duplicates. Texts that are null or contain no words have no links. Texts are never truncated.
    Rows with a null id are dropped, and duplicate ids keep the row whose text sorts first. Other
    columns are ignored, and empty input gives empty output.
    """
    texts_df = deduplicate_by_key(
        documents_df.select("doc_id", "text"), "doc_id", "text"
    )
    return _cluster_documents(texts_df, config, block_documents)


def drop_near_duplicates(
    documents_df: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    block_documents: int = 1024,
) -> DataFrame:
    """Return the row that ``jaccard_clusters`` keeps for each cluster, with all its columns."""
    documents_df = deduplicate_by_key(documents_df, "doc_id", "text")
    clusters_df = _cluster_documents(
        documents_df.select("doc_id", "text"), config, block_documents
    )
    duplicates_df = broadcast_if_small(
        clusters_df.filter("NOT kept").select("doc_id"), "duplicates"
    )
    return documents_df.join(duplicates_df, "doc_id", "left_anti")


def _cluster_documents(
    texts_df: DataFrame, config: SimilarityConfig, block_documents: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _compute_signatures(batch[rows], config)
                for rows in text_slices(batch["text"])
            )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, config)

    signatures_df = materialize(
        texts_df.mapInArrow(hash_batches, _SIGNATURE_SCHEMA), "signatures"
    )
    signature_aggs = (first(name).alias(name) for name in ("size", "buckets"))
    originals_df = materialize(
        signatures_df.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("original"),
            count("*").alias("copies"),
            *signature_aggs,
        ),
        "originals",
    )
    assignments_df = broadcast_if_small(
        _assign_candidate_blocks(originals_df, block_documents), "routes"
    )
    link_counts_df = (
        texts_df.withColumnRenamed("doc_id", "original")
        .join(assignments_df, "original")
        .select(
            "original", "copies", "text", "block", explode("partners").alias("partner")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(verify_tile, LINK_COUNTS_SCHEMA)
    )
    members_df = lookup(
        signatures_df.selectExpr("doc_id AS member", "digest"),
        originals_df.select("digest", "original", "copies"),
        ["digest"],
    )
    return cluster_by_links(
        members_df, materialize(link_counts_df, "tallies")
    ).selectExpr(
        "member AS doc_id", "least AS class_id", "n_links", "member = least AS kept"
    )


def _assign_candidate_blocks(
    originals_df: DataFrame, block_documents: int
) -> DataFrame:
    """Assign each original with candidates a ``block``, and list their blocks in ``partners``.

    The blocking key is ``leader``, the minimum id within two hops in the candidate graph, so nearly
    all documents in a near-duplicate group share it. Oversized groups are split across blocks.
    """
    candidates_df = originals_df.withColumn("leader", col("original"))
    for _ in range(2):
        candidates_df = materialize(_with_bucket_leader(candidates_df), "candidates")
    candidates_df = candidates_df.join(
        originals_df.select("original", "copies", "size"), "original"
    )
    group_size = F.sum(greatest("size", lit(_GRAMS_PER_DOCUMENT)))
    num_blocks = ceil(group_size / (block_documents * _GRAMS_PER_DOCUMENT)).alias(
        "parts"
    )
    assigned_df = lookup(
        candidates_df, candidates_df.groupBy("leader").agg(num_blocks), ["leader"]
    ).select(
        "original",
        "copies",
        xxhash64("leader", pmod(xxhash64("original"), "parts")).alias("block"),
        explode("buckets").alias("bucket"),
    )
    bucket_blocks_df = assigned_df.groupBy("bucket").agg(
        collect_set("block").alias("blocks")
    )
    return (
        lookup(assigned_df, bucket_blocks_df, ["bucket"])
        .groupBy("original", "copies", "block")
        .agg(array_distinct(flatten(collect_list("blocks"))).alias("partners"))
    )


def _with_bucket_leader(originals_df: DataFrame) -> DataFrame:
    """Keep only shared ``buckets`` and their originals, propagating the minimum ``leader``."""
    exploded_df = originals_df.select(
        "original", "leader", explode("buckets").alias("bucket")
    )
    min_leader = F.min("leader").alias("leader")
    buckets_df = exploded_df.groupBy("bucket").agg(
        min_leader, count("*").alias("members")
    )
    shared_df = lookup(
        exploded_df.drop("leader"),
        buckets_df.filter("members > 1"),
        ["bucket"],
        "inner",
    )
    return shared_df.groupBy("original").agg(
        min_leader, collect_list("bucket").alias("buckets")
    )


def _ngram_hash_sets(
    texts: pa.Array | pa.ChunkedArray, ngram_size: int
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct n-grams."""
    words = Words(pc.utf8_lower(texts))
    ngram_sizes = np.clip(words.counts, 1, ngram_size)
    ngram_counts = words.counts - ngram_sizes + 1
    starts = ranges(words.bounds[:-1], ngram_counts)
    hashes = PhraseHasher(words).hashes(starts, np.repeat(ngram_sizes, ngram_counts))
    return [
        _deduplicate_sorted(doc_hashes)
        for doc_hashes in np.split(hashes, lengths_to_offsets(ngram_counts)[1:-1])
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_signatures(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    ngram_sets = _ngram_hash_sets(batch["text"], config.words)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets], np.int64)
    ngrams = np.concatenate(ngram_sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    bands, rows = config.banding()
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        np.random.default_rng(config.seed).integers(2**32, size=(bands, rows)) | 1
    )
    buckets = np.zeros((len(ngram_sets), bands), np.uint64)
    for band in range(bands):
        bucket = np.full(len(starts), (band + 1) << 32, np.uint64)
        for multiplier in multipliers[band].astype(np.uint32):
            bucket = splitmix64_mix(
                bucket ^ np.minimum.reduceat(ngrams * multiplier, starts)
            )
        buckets[sizes > 0, band] = bucket
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
            "size": sizes,
            "buckets": to_list_array(buckets.view(np.int64)),
        }
    )


def _verify_candidate_pairs(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Count pairs that meet the Jaccard threshold, between a tile's two blocks or within one."""
    ngram_sets = _ngram_hash_sets(tile["text"], config.words)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets], np.int32)
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    intersections = _intersection_sizes(
        [ngram_sets[row] for row in left], [ngram_sets[row] for row in right]
    )
    is_link = (
        intersections / (sizes[left, None] + sizes[right] - intersections)
        >= config.threshold
    )
    rows, columns = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(left, right) else is_link
    )
    counter = LinkCounter(tile)
    counter.add(left[rows], right[columns])
    return counter.table()


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise intersection sizes between the left and right sets.

    Multiplies incidence matrices in chunks of a few thousand n-grams. The n-grams are
    dictionary-encoded in order of appearance, so most products involve only a few of the sets.
    """
    encoded = pa.array(np.concatenate([*left, *right])).dictionary_encode()
    side_ids = np.split(encoded.indices.to_numpy(), [sum(map(len, left))])
    is_present = [
        np.bincount(ids, minlength=len(encoded.dictionary)) > 0 for ids in side_ids
    ]
    is_shared = is_present[0] & is_present[1]
    intersections = np.zeros((len(left), len(right)), np.int32)
    matrices = _incidence_matrices(left, side_ids[0], is_shared), _incidence_matrices(
        right, side_ids[1], is_shared
    )
    for (rows, left_matrix), (columns, right_matrix) in zip(*matrices, strict=True):
        intersections[np.ix_(rows, columns)] += (left_matrix @ right_matrix.T).astype(
            np.int32
        )
    return intersections


def _incidence_matrices(
    ngram_sets: list[np.ndarray], ngram_ids: np.ndarray, is_shared: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of shared n-grams, yield the matching sets' indices and incidence matrix."""
    set_ids = np.repeat(np.arange(len(ngram_sets)), [*map(len, ngram_sets)])[
        is_shared[ngram_ids]
    ]
    chunk, column = np.divmod(
        lengths_to_offsets(is_shared)[ngram_ids[is_shared[ngram_ids]]],
        _GRAMS_PER_PRODUCT,
    )
    chunk_sizes = np.bincount(
        chunk, minlength=math.ceil(is_shared.sum() / _GRAMS_PER_PRODUCT)
    )
    for entries in np.split(
        np.argsort(chunk, kind="stable"), lengths_to_offsets(chunk_sizes)[1:-1]
    ):
        chunk_set_ids, row = np.unique(set_ids[entries], return_inverse=True)
        matrix = np.zeros((len(chunk_set_ids), _GRAMS_PER_PRODUCT), np.float32)
        matrix[row, column[entries]] = 1
        yield chunk_set_ids, matrix
