"""Tests comparing cross-polytope LSH nearest neighbour search with brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from clickmart.llm.cross_polytope import CrossPolytopeHash, hadamard
from clickmart.llm.nearest import nearest_neighbours
from clickmart.llm.queries import neighbour_search
from clickmart.llm.reranking import TopKHits
from clickmart.llm.tables import read_corpus
from tests.llm.samples import table

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate each query's ranks, ordering and scores, then return recall@k."""
    hits = 0
    assert len(results) == k * len(query_ids)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        expected_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        query_rows = sorted(row[1:] for row in results if row.query_id == query_id)
        ids = sorted(
            {row[1] for row in query_rows} - {query_id}, key=lambda n: (-scores[n], n)
        )
        assert query_rows == [(rank, n, scores[n]) for rank, n in enumerate(ids, 1)]
        hits += len(set(ids) & set(expected_ids))
    return hits / len(results)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize("bits", [1, 5, 8])
def test_probes_start_at_primary_bucket_and_cover_all_buckets(bits):
    vectors = np.random.default_rng(0).standard_normal((50, 10))
    hasher = CrossPolytopeHash(10, tables=3, bits=bits)
    buckets = hasher.cells(vectors, 2**bits)
    assert np.array_equal(buckets[:, :, :1], hasher.cells(8 * vectors))
    assert np.array_equal(buckets[:, :, :2], hasher.cells(vectors, 2))
    assert (np.sort(buckets.reshape(50, -1)) == np.arange(3 * 2**bits)).all()


def test_recall_with_varying_norms_duplicates_and_bucket_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[:500] = 2 * vectors[0]
    vectors[500:1000] = vectors[500] + 0.01 * rng.standard_normal((500, 24))
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    results = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), 10, bucket_rows=48
    ).collect()
    assert compute_recall(results, vectors, range(0, 3000, 10), 10) >= 0.9


def test_full_recall_when_corpus_and_queries_are_both_skewed(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 16))
    vectors[:600] = vectors[0] + 0.01 * rng.standard_normal((600, 16))
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        df, df, 3, target_recall=1, audit_queries=900, bucket_rows=2
    )
    assert compute_recall(result_df.collect(), vectors, range(900), 3) == 1


def test_reranking_is_independent_of_candidate_order_and_batching():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (2500, 6)) / 10
    candidates = pa.table({"vec_id": np.arange(2500), "embedding": vectors.tolist()})
    queries = candidates[:40].append_column("floor", pa.nulls(40, pa.float64()))
    for num_batches in (1, 7, 600):
        top_k = TopKHits(queries, 5, 6)
        for batch_indices in np.array_split(rng.permutation(2500), num_batches):
            top_k.offer(np.arange(40), candidates.take(batch_indices))
        for query_id, ids in enumerate(
            top_k.table()["vec_id"].to_numpy().reshape(40, 5)
        ):
            order = np.argsort(
                -np.cumsum(vectors * vectors[query_id], axis=1)[:, -1], kind="stable"
            )
            assert ids.tolist() == order[order != query_id][:5].tolist()


def test_single_vector_has_no_neighbours(spark):
    df = table(spark, SCHEMA, [(1, [1.0, 2.0])])
    assert nearest_neighbours(df, df).isEmpty()


def test_small_input_ranks_all_valid_vectors_and_skips_invalid_ones(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -2.0]),
        (5, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    edge_cases = [
        valid_rows[1],
        (5, [4.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = table(spark, SCHEMA, valid_rows + edge_cases)
    results = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 10")).collect()
    assert sorted(results) == [
        (1, 1, 5, 3.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, 0.0),
        (1, 4, 2, -1.0),
    ]


def test_recall_on_sample_corpus(spark, large_sample_dir):
    rows = (
        read_corpus(spark, large_sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    assert [row.vec_id for row in rows] == list(range(len(rows)))
    vectors = np.array([row.embedding for row in rows])
    results = neighbour_search(spark, large_sample_dir).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9
