"""Tests for HNSW search and embedding deduplication against brute-force references."""

import math

import numpy as np
import pytest

from clickmart.llm.embedding_dedup import SearchConfig, embedding_components
from clickmart.llm.hnsw import NO_NODE, SmallWorld
from clickmart.llm.vectors import normalize_rows
from tests.llm.samples import reference_components, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def outcome(spark, rows, config: SearchConfig) -> dict[int, tuple]:
    results = embedding_components(table(spark, SCHEMA, rows), config).collect()
    assert len({row.vec_id for row in results}) == len(results)
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)
    return {row.vec_id: (row.n_links, row.component_id) for row in results}


def test_recall_increases_with_beam_width():
    points = normalize_rows(
        np.random.default_rng(2).standard_normal((3200, 32))
    ).astype(np.float32)
    queries = points[:200]
    graph = SmallWorld.build(points[200:], degree=12, beam=24)
    assert [layer.shape for layer in graph.layers] == [
        (3000, 24),
        (250, 12),
        (20, 12),
        (1, 12),
    ]
    for node, neighbours in enumerate(graph.layers[0]):
        assert (
            len({*neighbours.tolist()} - {NO_NODE, node})
            == (neighbours != NO_NODE).sum()
            > 0
        )
    ground_truth = np.argsort(-queries @ graph.vectors.T)[:, :10]

    def recall(beam_width: int) -> float:
        return (
            (
                graph.search(queries, beam_width)[0][:, None, :]
                == ground_truth[:, :, None]
            )
            .any(axis=2)
            .mean()
        )

    assert recall(10) < 0.95 < recall(96) and recall(3000) == 1


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(shard_rows=400, beam=1, degree=4)],
    ids=["default", "narrow shards"],
)
def test_pairs_clusters_and_chains_match_brute_force(spark, search):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 32))
    vectors[:100] = vectors[0]
    vectors[100:500] = vectors[0] + 0.22 * rng.standard_normal((400, 32))
    vectors[500:600] = 3 * (vectors[600:700] + 0.38 * rng.standard_normal((100, 32)))
    for n in range(700, 760):
        vectors[n] = 0.96 * vectors[n - 1] + 0.28 * vectors[n]
    ids = rng.permutation(2000).tolist()
    labels = (np.arange(2000) % 10 == 0).astype(int)
    unit_vectors = normalize_rows(vectors)
    edge_mask = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    expected = reference_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(edge_mask))
    )
    rows = zip(ids, vectors.tolist(), labels.tolist(), strict=True)
    assert outcome(spark, rows, search) == expected


def test_invalid_and_unmatched_vectors_are_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 10)]
    singletons += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [-1.0], 1),
    ]
    connected = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [1e300, 1e299], 1),
        (4, [1e-300], 1),
    ]
    rows = [*singletons, *connected, connected[0], (None, [1.0, 0.0], 1)]
    expected = {n: (0, n) for n, _, _ in singletons} | {
        n: (3, 1) for n, _, _ in connected
    }
    assert outcome(spark, rows, SearchConfig()) == expected
