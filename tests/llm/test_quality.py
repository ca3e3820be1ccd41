"""Tests that the ordinal model recovers known parameters and generalizes to unseen documents."""

import numpy as np
import pytest

from clickmart.llm.ordinal import SparseRows, fit_ordinal
from clickmart.llm.quality import fit_quality_model, grade_documents, training_sample
from clickmart.llm.queries import grade_by_labels
from clickmart.llm.tables import read_corpus
from tests.llm.samples import physical_plan, random_words, table, texts_table

RATINGS = "doc_id bigint, grade int"
GRADE_WORDS = ["awful", "poor", "decent", "superb"]


def make_graded_text(seed: int) -> str:
    """Generate synthetic text with grade ``seed % 4``."""
    return " ".join([*random_words(seed, 30, 300), GRADE_WORDS[seed % 4]])


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(4)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.5, 0.2, 2.0])
    features = rng.standard_normal((30_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.full(len(features), 3),
        np.tile(np.arange(3), len(features)),
        features.ravel(),
    )
    fitted_params = fit_ordinal([(rows, grades)], 4, spread=np.ones(3))
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_learns_four_grades_despite_edge_case_rows(spark):
    rows = [(n, make_graded_text(n)) for n in range(440)]
    edge_cases = [
        (500, None),
        (501, ""),
        (502, " \n"),
        (None, make_graded_text(3)),
        rows[3],
        (503, "x " * 10**6),
    ]
    ratings = [(n, n % 4) for n in range(400)]
    ratings += [(0, 3), (1, None), (None, 1), (2, 9), (500, 3), (999, 0)]
    documents = texts_table(spark, rows + edge_cases)
    model = fit_quality_model(documents, table(spark, RATINGS, ratings), levels=4)
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = grade_documents(documents, model, min_grade=2).collect()
    assert len(graded) == len(rows + edge_cases) and {
        row["grade"] for row in graded
    } == {"extra"}
    for row in graded:
        assert 0 <= row.tail_probability <= 1 and row.kept == (
            row.tail_probability >= 0.5
        )
        if row.doc_id in range(400, 440):
            assert (round(row.expected_grade), row.kept) == (
                row.doc_id % 4,
                row.doc_id % 4 >= 2,
            )
        if row.doc_id in (500, 501, 502):
            assert (row.expected_grade, row.tail_probability) == (0, 0)
    assert (
        len({row.expected_grade for row in graded if row.text == make_graded_text(3)})
        == 1
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = texts_table(spark, [(n, f"only{n:03}") for n in range(200)])
    ratings = table(spark, RATINGS, [(n, n % 2) for n in range(200)])
    sample_a, sample_b = (
        training_sample(documents.repartition(n), ratings, 20) for n in (1, 5)
    )
    assert (
        sample_a.equals(sample_b)
        and len(sample_a) == 20
        and max(sample_a["doc_id"].to_pylist()) > 100
    )
    # Each text yields five features: the word, two stems, a word shape and a repetition feature.
    assert len(training_sample(documents, ratings, max_features=52)) == 10


def test_generalizes_to_unseen_inflections(spark):
    # Each synthetic text has a unique suffix on the word that predicts its grade.
    rows = [
        (n, " ".join([*random_words(n, 30, 300), f"{GRADE_WORDS[n % 2 * 3]}{n}"]))
        for n in range(100, 240)
    ]
    documents = texts_table(spark, rows)
    ratings = table(spark, RATINGS, [(n, n % 2) for n in range(100, 200)])
    graded = grade_documents(documents, fit_quality_model(documents, ratings, levels=2))
    predictions = graded.filter("doc_id >= 200").select("doc_id", "kept")
    assert dict(predictions.collect()) == {n: n % 2 == 1 for n in range(200, 240)}


def test_keeps_all_non_empty_texts_when_ratings_are_empty(spark):
    documents = texts_table(spark, [(1, "some words"), (2, None)])
    model = fit_quality_model(documents, table(spark, RATINGS, []), levels=3)
    predictions = grade_documents(documents, model).select("doc_id", "kept")
    assert dict(predictions.collect()) == {1: True, 2: False}


def test_classifies_held_out_corpus_documents(spark, large_sample_dir):
    documents, labels = (
        read_corpus(spark, large_sample_dir, n) for n in ("documents", "labels")
    )
    graded = grade_by_labels(documents, labels.filter("doc_id % 4 != 0"))
    plan = physical_plan(graded)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    held_out = graded.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    by_grade = held_out.selectExpr(
        "quality * (2 - toxic) AS grade", "int(kept)"
    ).groupBy("grade")
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = (
        rate for _, rate in sorted(by_grade.avg("kept").collect())
    )
    assert junk_keep_rate < 0.02 and toxic_keep_rate < 0.06 and clean_keep_rate > 0.99
