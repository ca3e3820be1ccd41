"""Check that approximate aggregates stay within their error bounds of the exact results."""

import math

import pytest

from clickmart.plans.reports import estimates
from tests.compare import collect_records, select


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write enough devices and dwell times to exceed sketch capacity and force estimation."""
    output_dir = tmp_path_factory.mktemp("crowded")
    spark.range(400_000).selectExpr(
        "pmod(xxhash64(id div 4), 90000) AS device_id",
        "pmod(xxhash64(id div 4, 1), 3) AS store_id",
        "20240101 + id div 200000 AS date_id",
        "pmod(xxhash64(id), 2000000) AS time_stamp",
    ).write.parquet(str(output_dir / "wh_fact_view.parquet"))
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def facts_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact(approx_df, exact, *keys: str):
    """Pair approximate and exact rows by key, requiring a one-to-one match."""
    exact = {tuple(row[key] for key in keys): row for row in exact.to_pylist()}
    rows = collect_records(approx_df)
    assert len(rows) == len(exact)
    return [(row, exact.pop(tuple(row[key] for key in keys))) for row in rows]


def test_unique_devices(spark, facts_dir):
    sql = """
        SELECT ['store_day', 'store', 'day', 'all'][grouping(store_id, date_id) + 1] AS level,
            store_id, date_id, count(*) AS views, count(DISTINCT device_id) AS devices
        FROM wh_fact_view WHERE date_id IS NOT NULL
        GROUP BY CUBE (store_id, date_id) HAVING views > 0
    """
    approx_df = estimates.approx_unique_devices(spark, facts_dir)
    for row, exact in pair_with_exact(
        approx_df, select(sql, facts_dir), "level", "store_id", "date_id"
    ):
        assert row["views"] == exact["views"]
        assert row["approx_devices"] == pytest.approx(exact["devices"], rel=0.03, abs=1)


def test_audience_overlap(spark, facts_dir):
    sql = """
        WITH audience AS (
            SELECT store_id, list(DISTINCT device_id) AS ids FROM wh_fact_view GROUP BY ALL
        )
        SELECT a.store_id AS store_a, b.store_id AS store_b, list_unique(a.ids || b.ids) AS either,
            len(a.ids) + len(b.ids) - either::BIGINT AS shared
        FROM audience a JOIN audience b ON a.store_id < b.store_id
    """
    approx_df = estimates.approx_audience_overlap(spark, facts_dir)
    for row, exact in pair_with_exact(
        approx_df, select(sql, facts_dir), "store_a", "store_b"
    ):
        assert row["approx_union"] == pytest.approx(exact["either"], rel=0.03)
        assert row["approx_shared"] == pytest.approx(
            exact["shared"], abs=0.03 * exact["either"]
        )
        assert 0 <= row["approx_shared"] <= row["approx_union"]


def test_dwell_quantiles(spark, facts_dir):
    sql = """
        SELECT store_id, list(dwell ORDER BY dwell) AS dwells
        FROM (
            SELECT store_id, (time_stamp - lag(time_stamp) OVER visit) / 1000 AS dwell
            FROM (SELECT DISTINCT store_id, device_id, time_stamp FROM wh_fact_view)
            WHERE device_id NOT IN (42, 142593372)
            WINDOW visit AS (PARTITION BY store_id, device_id ORDER BY time_stamp)
        )
        WHERE dwell <= 1800 GROUP BY ALL
    """
    approx_df = estimates.approx_dwell_quantiles(spark, facts_dir)
    assert approx_df.filter(
        "p90_seconds NOT BETWEEN p50_seconds AND p99_seconds"
    ).isEmpty()
    for row, exact in pair_with_exact(approx_df, select(sql, facts_dir), "store_id"):
        dwell_times = exact["dwells"]
        size = len(exact["dwells"])
        assert row["dwells"] == size
        for name, quantile in estimates.DWELL_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * size) + 1, size)
            assert dwell_times[min_rank - 1] <= row[name] <= dwell_times[max_rank - 1]
