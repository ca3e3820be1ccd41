"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from clickmart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_clusters,
)
from clickmart.llm.queries import jaccard_join
from clickmart.llm.tables import read_corpus
from tests.llm.samples import (
    reference_components,
    random_words,
    texts_table,
    split_words,
)


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, tuple]:
    def extract_ngrams(text: str | None) -> set[str]:
        words = split_words(text and text.lower())
        return {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_near_duplicate(left: set, right: set) -> bool:
        return not left.isdisjoint(right) and 5 * len(left & right) >= 4 * len(
            left | right
        )

    ngrams = {doc_id: extract_ngrams(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if is_near_duplicate(ngrams[a], ngrams[b])
    ]
    return reference_components(texts, edges)


def outcome(clusters) -> dict[int, tuple]:
    rows = clusters.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1])
def test_banding_meets_target_recall_within_hash_budget(threshold):
    bands, rows_per_band = SimilarityConfig(threshold=threshold).banding()
    assert (
        bands * rows_per_band <= 128
        and 1 - (1 - threshold**rows_per_band) ** bands >= 0.9999
    )


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(threshold=0.1, max_hashes=8)


@pytest.mark.parametrize("block_documents", [8, 1024])
def test_clusters_chains_and_edge_cases_match_brute_force(spark, block_documents):
    rng = random.Random(8)
    base_words = random_words(0, 150)
    chain_words = random_words(1, 900)

    def perturb(words: list[str]) -> str:
        positions = rng.sample(range(len(words)), rng.randrange(4))
        return " ".join(
            f"x{rng.random()}" if n in positions else w for n, w in enumerate(words)
        )

    texts = [perturb(base_words) for _ in range(120)] + [
        perturb(random_words(2, 30_000)) for _ in range(3)
    ]
    texts += [" ".join(chain_words[i : i + 200]) for i in range(0, 700, 15)]
    # Pairs sharing 80 and 79 of 100 n-grams: exactly at the threshold and just below it.
    texts += [
        " ".join(random_words(seed, n))
        for seed, n in [(3, 104), (3, 84), (4, 104), (4, 83)]
    ]
    texts += [None, None, "", " ", "Short one", "short\tONE", "short", "one short"]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    rows = [
        *texts_by_id.items(),
        *list(texts_by_id.items())[:5],
        (None, texts[0]),
        (next(iter(texts_by_id)), "~"),
    ]
    clusters = jaccard_clusters(
        texts_table(spark, rows), block_documents=block_documents
    )
    assert outcome(clusters) == brute_force_clusters(texts_by_id)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(2, "a b"), (1, "a b"), (1, "a b"), (3, None), (4, None), (None, "c")]
    deduplicated = drop_near_duplicates(texts_table(spark, rows)).select(
        "doc_id", "text", "kept", "`a.b`"
    )
    assert sorted(deduplicated.collect()) == [
        (*row, "extra", "extra") for row in rows[2:5]
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert outcome(jaccard_join(spark, sample_dir)) == brute_force_clusters(texts)
