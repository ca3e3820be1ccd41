"""Tests that the Feistel permutation is a bijection and fully determines shard assignment."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickmart.llm.queries import NUM_SHARDS, shuffled_shards
from clickmart.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import select
from tests.llm.samples import texts_table

ROWS = [(n * n - 500, "same") for n in range(200)]
ROWS += [
    (None, None),
    (None, ""),
    (3, "x" * 2_000_000),
    (2**62, "twice"),
    (2**62, "twice"),
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=5)
    row_numbers = np.arange(size)
    positions = permutation.forward(row_numbers)
    assert np.array_equal(np.sort(positions), row_numbers)
    assert np.array_equal(permutation.backward(positions), row_numbers)


def test_positions_are_uncorrelated_with_row_numbers_and_across_seeds():
    row_numbers = np.arange(20_000)
    positions = [
        FeistelPermutation(len(row_numbers), seed).forward(row_numbers)
        for seed in (0, 1)
    ]
    correlations = np.corrcoef([row_numbers, *positions, np.roll(positions[0], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_rejects_out_of_range_row_number():
    with pytest.raises(ValueError, match="from 0 to 9"):
        FeistelPermutation(10).forward(np.array([10]))


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_number_determines_shard_and_slot(spark, partitions):
    sharded_df = assign_shards(
        texts_table(spark, ROWS).repartition(partitions), 6, seed=9
    )
    rows = sorted(sharded_df.collect(), key=lambda row: row.row_number)
    assert [row.doc_id for row in rows] == [None] * 2 + sorted(
        n for n, _ in ROWS if n is not None
    )
    positions = FeistelPermutation(len(ROWS), 9).forward(np.arange(len(ROWS)))
    assert [(row.slot, row.shard) for row in rows] == [divmod(n, 6) for n in positions]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert {(row["a.b"], row["rank"], row["row"]) for row in rows} == {("extra",) * 3}


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(texts_table(spark, ROWS).select("doc_id"), 2)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=40)
    actual = pq.read_table(tmp_path / "shards" / "shard=1" / "file=1")
    assert actual["slot"].to_pylist() == list(range(40, 80))


def test_corpus_is_evenly_distributed_across_shards(spark, sample_dir):
    rows = shuffled_shards(spark, sample_dir).collect()
    assert sorted(row.slot * NUM_SHARDS + row.shard for row in rows) == list(
        range(len(rows))
    )
    sizes = select("SELECT doc_id, strlen(text) + 16 FROM documents", sample_dir)
    assert {row.doc_id: row.size for row in rows} == dict(
        zip(*sizes.to_pydict().values())
    )
