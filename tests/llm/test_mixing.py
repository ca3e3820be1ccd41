"""Tests that temperature mixing respects its target entropy, epoch limit and source quotas."""

import math
from collections import Counter

import pytest

from clickmart.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from clickmart.llm.queries import temperature_mix
from tests.llm.samples import is_native, table, split_words

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web"] * 1500 + ["books"] * 200 + [None] * 60 + ["code"] * 40
ROWS = [(n, "w " * (1 + n % 17), source) for n, source in enumerate(SOURCES)]
INELIGIBLE_ROWS = [
    (None, "a", "web"),
    (-1, None, "web"),
    (-2, " \n", "void"),
    ROWS[0],
    (1, "z", "x"),
]
SIZES = {10_000: 1, 1000: 2, 10: 3}


def weights(exponent: float) -> list[float]:
    raw_weights = [
        size**exponent for size, count in SIZES.items() for _ in range(count)
    ]
    return [weight / sum(raw_weights) for weight in raw_weights]


def test_exponent_meets_target_entropy():
    exponent = MixtureConfig(target_entropy=0.8, max_epochs=1000).exponent(SIZES)
    assert -sum(w * math.log(w) for w in weights(exponent)) == pytest.approx(
        0.8 * math.log(6)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = MixtureConfig(target_entropy=1, max_epochs=3).exponent(SIZES)
    assert weights(exponent)[-1] * 12_030 / 10 == pytest.approx(3)


@pytest.mark.parametrize("sizes", [{}, {7: 1}, {7: 5}, {100: 1, 101: 1}])
def test_balanced_sources_are_not_reweighted(sizes):
    assert MixtureConfig().exponent(sizes) == 1


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=2, max_epochs=1)


def test_draws_fill_quotas_contiguously_regardless_of_partitioning(spark):
    documents = table(spark, SCHEMA, ROWS + INELIGIBLE_ROWS)
    draws = plan_mixture(documents).collect()
    assert set(draws) == set(plan_mixture(documents.repartition(5)).collect())
    total_tokens = sum(len(split_words(text)) for _, text, _ in ROWS)
    assert {draw.source for draw in draws} == set(SOURCES)
    for source in set(SOURCES):
        source_draws = sorted(
            (d for d in draws if d.source == source), key=lambda d: d.progress
        )
        offset, quota = 0, source_draws[0].quota
        for draw in source_draws:
            assert draw.progress == offset / quota
            offset += draw.n_tokens
        assert (
            abs(offset - quota) <= 17 / 2
            and abs(quota - source_draws[0].weight * total_tokens) <= 1
        )
        draws_per_doc = Counter(draw.doc_id for draw in source_draws)
        counts = [
            draws_per_doc[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert (
            max(counts) - min(counts) <= 1
            and max(counts) <= 4
            and sum(counts) == len(source_draws)
        )
    code_draws = sorted(
        (draw for draw in draws if draw.source == "code"), key=lambda d: d.progress
    )
    assert (
        len(
            {
                tuple(d.doc_id for d in code_draws if d.epoch == epoch)
                for epoch in range(4)
            }
        )
        == 4
    )


def test_mix_sources_preserves_input_columns(spark):
    rows = [(1, "w " * 300_000, "long"), (2, "w " * 100_000, "short")]
    mixed = mix_sources(
        table(spark, SCHEMA, rows), MixtureConfig(1.0, 3, budget=1.5)
    ).collect()
    assert sorted((row.doc_id, row.epoch) for row in mixed) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]
    assert {(row.doc_id, row.text, row.source) for row in mixed} == set(rows)
    assert {row["offset"] for row in mixed} == {"extra"}


def test_temperature_mix_uses_only_native_operators(spark, sample_dir):
    assert is_native(temperature_mix(spark, sample_dir))
