"""Check that models outperform simple baselines on held-out events without data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from clickmart.plans.models.forecast import traffic_forecast
from clickmart.plans.models.holdout import DEFAULT_CUTOFF, day_start_micros
from clickmart.plans.models.propensity import purchase_propensity
from clickmart.plans.models.recommendations import (
    product_embeddings,
    product_recommender,
)
from clickmart.plans.models.segments import MEASURES, device_segments
from tests.compare import assert_same_rows, collect_records, select
from tests.folders import DAY, MINUTE, T0, event, read_rows

CUTOFF = day_start_micros(DEFAULT_CUTOFF) // 1000


@pytest.fixture(scope="module")
def result_of(spark, data_dir, start_all):
    jobs = [
        purchase_propensity,
        product_embeddings,
        product_recommender,
        device_segments,
    ]
    futures = start_all(lambda job: job(spark, data_dir), jobs)
    return lambda job: futures[job].result()


def viewed(data_dir: str, period: str) -> dict[str, set[str]]:
    sql = f"""
        SELECT device_id, list(product_id) AS products FROM device_events
        WHERE collection = 'product_view' AND product_id != '' AND time_stamp {period} GROUP BY ALL
    """
    rows = select(sql, data_dir, uses="device_events").to_pylist()
    return {row["device_id"]: set(row["products"]) for row in rows}


def group_by_device(recommendations_df) -> dict[str, list]:
    by_device = defaultdict(list)
    for row in recommendations_df.orderBy("position").collect():
        by_device[row.device_id].append(row)
    return by_device


def read_events_before_cutoff(data_dir: str) -> list[dict]:
    rows = read_rows(data_dir, "raw_events")
    return [
        row
        for row in rows
        if row["time_stamp"] is not None and row["time_stamp"] < CUTOFF
    ]


def test_recommender_returns_top_k_unseen_products_per_device(result_of, data_dir):
    seen = viewed(data_dir, f"< {CUTOFF}")
    by_device = group_by_device(result_of(product_recommender))
    catalog = set().union(*seen.values())
    assert by_device.keys() <= seen.keys()
    for device, products in seen.items():
        rows, expected_count = by_device[device], min(10, len(catalog - products))
        assert [row.position for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_id for row in rows} & (catalog - products))
            == expected_count
        )
        scores = [row.score for row in rows]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommender_outperforms_popularity_baseline(spark, sample_dir):
    seen = viewed(sample_dir, f"< {CUTOFF}")
    held_out = viewed(sample_dir, f">= {CUTOFF}")
    viewer_counts = Counter(
        product for products in seen.values() for product in products
    )
    popular = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    hits = baseline = 0
    for device, rows in group_by_device(product_recommender(spark, sample_dir)).items():
        targets = held_out.get(device, set())
        hits += len(targets.intersection(row.product_id for row in rows))
        baseline += len(
            targets.intersection([p for p in popular if p not in seen[device]][:10])
        )
    assert hits > 2 * baseline > 0


def test_held_out_events_do_not_affect_recommendations(spark, sample_dir, folder_of):
    train_only_df = product_recommender(
        spark, folder_of(raw_events=read_events_before_cutoff(sample_dir))
    )
    assert_same_rows(product_recommender(spark, sample_dir), train_only_df)


def test_every_viewed_product_has_unit_or_zero_embedding(result_of, data_dir):
    rows = collect_records(result_of(product_embeddings))
    products = set().union(*viewed(data_dir, "IS NOT NULL").values())
    assert sorted(row["product_id"] for row in rows) == sorted(products)
    assert {round(math.hypot(*row["embedding"]), 4) for row in rows} <= {0, 1}


def test_embedding_similarity_predicts_held_out_transitions(
    spark, sample_dir, folder_of
):
    rows = collect_records(
        product_embeddings(
            spark, folder_of(raw_events=read_events_before_cutoff(sample_dir))
        )
    )
    vectors = {row["product_id"]: np.array(row["embedding"]) for row in rows}
    held_out = [
        row
        for row in read_rows(sample_dir, "raw_events")
        if (row["time_stamp"] or 0) >= CUTOFF
    ]
    transitions = select(
        "FROM product_transitions",
        folder_of(raw_events=held_out),
        uses="product_transitions",
    )
    pairs = [
        (edge["from_product"], edge["to_product"]) for edge in transitions.to_pylist()
    ]
    embedded_pairs = [pair for pair in pairs if set(pair) <= vectors.keys()]
    sources, targets = (
        np.array([vectors[pair[i]] for pair in embedded_pairs]) for i in (0, 1)
    )
    similarities = sources @ targets.T
    assert (
        area_under_roc(np.eye(len(sources), dtype=bool).ravel(), similarities.ravel())
        > 0.7
    )


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_propensity_scores_every_held_out_session(result_of, data_dir):
    predictions_df = result_of(purchase_propensity)
    sql = f"""
        SELECT device_id, session_start, purchased
        FROM device_sessions WHERE session_start >= '{DEFAULT_CUTOFF}'
    """
    scored_df = predictions_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_same_rows(scored_df, select(sql, data_dir, uses="device_sessions"))


def test_propensity_meets_auc_and_calibration_thresholds(spark, large_sample_dir):
    predictions = purchase_propensity(spark, large_sample_dir).toArrow()
    purchased, probability = (
        predictions[name].to_numpy() for name in ("purchased", "probability")
    )
    assert area_under_roc(purchased, probability) >= 0.6
    assert probability.mean() == pytest.approx(purchased.mean(), rel=0.2)


def test_propensity_ignores_events_after_session_start(spark, awkward_dir, folder_of):
    start = CUTOFF - T0 + DAY
    events = [
        *read_events_before_cutoff(awkward_dir),
        event("browses", start),
        event("buys", start),
    ]
    events += [
        event("buys", start + MINUTE, event_type, user_id_db="7")
        for event_type in ("cart_add", "purchase")
    ]
    predictions = collect_records(
        purchase_propensity(spark, folder_of(raw_events=events))
    )
    assert {row["purchased"] for row in predictions} == {False, True}
    assert len({row["probability"] for row in predictions}) == 1


def segment_quality(segments_df) -> tuple[float, float]:
    """Return the share of devices nearest their own centroid and the unexplained variance ratio."""
    pdf = segments_df.toArrow().to_pandas()
    points = np.log1p(pdf[list(MEASURES)].to_numpy())
    segments = pdf["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(points)), segments]
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    return (
        np.mean(sq_errors <= sq_distances.min(axis=1)),
        sq_errors.sum() / total_sum_of_squares,
    )


def test_segments_include_every_device_with_its_features(result_of, data_dir):
    sql = """
        SELECT device_id, count(*) AS events, count(DISTINCT nullif(product_id, '')) AS products,
            count(*) FILTER (collection = 'search') AS searches,
            count(*) FILTER (collection = 'cart_add') AS carts,
            count(*) FILTER (collection = 'purchase') AS purchases
        FROM raw_events WHERE device_id != '' GROUP BY ALL
    """
    segments_df = result_of(device_segments).where("segment BETWEEN 0 AND 4")
    assert_same_rows(segments_df.drop("segment"), select(sql, data_dir))


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, folder):
    nearest_share, unexplained_ratio = segment_quality(
        device_segments(spark, request.getfixturevalue(folder))
    )
    assert nearest_share >= 0.98 and unexplained_ratio <= 0.32


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_all_segments_are_used_given_enough_distinct_feature_vectors(
    spark, folder_of, kinds
):
    event_counts = [1] * 200 + list(range(1, kinds + 1))
    events = [
        event(f"d{device}", 0)
        for device, n in enumerate(event_counts)
        for _ in range(n)
    ]
    segments_df = device_segments(spark, folder_of(raw_events=events))
    actual = segments_df.select("events", "segment").distinct().collect()
    assert len(actual) == kinds
    assert {row.segment for row in actual} == set(range(min(kinds, 5)))


def test_forecast_includes_actual_and_naive_counts(spark, data_dir):
    sql = """
        WITH days AS (
            SELECT store_id, event_time::DATE AS day FROM archive_events WHERE store_id != ''
        )
        SELECT store_id, DATE '2024-02-05' + ahead::INTEGER AS forecast_date,
            count(*) FILTER (day = forecast_date) AS actual,
            count(*) FILTER (day = forecast_date - 7) AS naive
        FROM days, range(7) AS week (ahead)
        WHERE store_id IN (
            SELECT store_id FROM days WHERE day BETWEEN '2024-01-01' AND '2024-02-04'
        )
        GROUP BY store_id, ahead
    """
    forecast_df = traffic_forecast(spark, data_dir).where(
        "forecast >= 0 AND NOT isnan(forecast)"
    )
    assert_same_rows(
        forecast_df.drop("forecast"), select(sql, data_dir, uses="archive_events")
    )


def test_forecast_outperforms_seasonal_naive_without_leakage(
    spark, sample_dir, folder_of
):
    forecast_df = traffic_forecast(spark, sample_dir)
    errors_df = forecast_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(naive - actual))"
    )
    forecast_error, naive_error = errors_df.first()
    assert forecast_error < 0.85 * naive_error
    train_only_df = traffic_forecast(
        spark, folder_of(raw_events=read_events_before_cutoff(sample_dir))
    )
    assert_same_rows(forecast_df.drop("actual"), train_only_df.drop("actual"))
