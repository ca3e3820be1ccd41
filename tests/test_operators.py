"""Compare skew-resistant operators with standard window functions and brute-force results."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, timestamp_seconds, unix_micros

from clickmart.operators.pruning import batch_range_filter, micros_of
from clickmart.operators.quantiles import exact_percentiles
from clickmart.operators.ranges import with_block_attributes
from clickmart.operators.timeline import (
    RunningAggregate,
    with_bounded_window,
    with_running_aggregates,
)
from clickmart.plans.journeys.paths import common_paths
from clickmart.plans.quality.anomalies import bot_bursts, traffic_spikes
from clickmart.sources.tables import read_table
from tests.columns import make_dataframe
from tests.compare import assert_same_rows, collect_records, select
from tests.folders import HOUR, MINUTE, SECOND, T0, event


@pytest.fixture(scope="module")
def timeline(spark):
    rng = Random(5)
    key_times = {
        (rng.choice(["hot", "hot", "cold", None]), rng.randint(-400, 400))
        for _ in range(500)
    }
    rows = [
        (*pair, rng.choice([None, None, *range(9)]))
        for pair in sorted(key_times, key=repr)
    ]
    return make_dataframe(spark, rows, key="string", at="bigint", value="bigint")


@pytest.mark.parametrize("width", [1, 37, 10_000])
def test_running_aggregates_match_standard_window(timeline, width):
    value = col("value")
    window = Window.partitionBy("key").orderBy("at")
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    expected = timeline.withColumns(
        {
            "total": F.sum(value).over(window),
            "before": F.max(value).over(window.rowsBetween(frame_start, -1)),
            "rest": F.sum(value).over(window.rowsBetween(0, frame_end)),
            "next": lead("at").over(window),
        }
    )
    actual = with_running_aggregates(
        timeline,
        ["key"],
        width=width,
        total=RunningAggregate(F.sum, value),
        before=RunningAggregate(F.max, value, inclusive=False),
        rest=RunningAggregate(F.sum, value, ahead=True),
        next=RunningAggregate(F.min, col("at"), ahead=True, inclusive=False),
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("reach", [1, 7, 1000])
def test_bounded_window_matches_standard_window(timeline, reach):
    def rolling_sum(window):
        return {"recent": F.sum("value").over(window.rangeBetween(-reach, 0))}

    expected = timeline.withColumns(
        rolling_sum(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(
        with_bounded_window(timeline, ["key"], rolling_sum, reach), expected
    )


@pytest.mark.parametrize("bins", [16, 2**16])
def test_percentiles_are_exact(spark, bins):
    rng = Random(6)
    rows = [("spread", int(rng.lognormvariate(8, 2)) - 2000) for _ in range(777)]
    rows += [("equal", 7)] * 100 + [
        (None, 1),
        (None, None),
        (None, 2**40),
        ("no values", None),
    ]
    values_by_key = defaultdict(list)
    for key, value in sorted(
        (row for row in rows if row[1] is not None), key=lambda row: row[1]
    ):
        values_by_key[key].append(value)
    percentiles = [1, 50, 95, 100]
    counts_df = (
        make_dataframe(spark, rows, key="string", value="bigint")
        .groupBy("key", "value")
        .count()
    )
    actual = exact_percentiles(counts_df, ["key"], "value", percentiles, bins)
    assert set(map(tuple, actual.collect())) == {
        (
            key,
            percentile,
            sorted_values[math.ceil(len(sorted_values) * percentile / 100) - 1],
        )
        for key, sorted_values in values_by_key.items()
        for percentile in percentiles
    }


@pytest.mark.parametrize(
    "days", [[], [None], [0, 19_000, 19_001, 22_000], range(-900, 900, 7)]
)
def test_batch_range_filter_keeps_rows_within_margin_and_prunes_distant_rows(
    spark, days
):
    def make_noon_df(epoch_days):
        noon = timestamp_seconds(col("day") * 86_400 + 43_200)
        return make_dataframe(spark, zip(epoch_days), day="bigint").withColumn(
            "time", noon
        )

    stored_df = make_noon_df([None, *range(-1000, 23_000)])
    with_micros_df = stored_df.withColumn(micros_of("time"), unix_micros("time"))
    required_days = {None} | {
        day + offset for day in days if day is not None for offset in range(-2, 3)
    }
    for column, margin in (("day", 2), ("time", 2 * 86_400_000_000)):
        matched_days = {
            row.day
            for row in with_micros_df.filter(
                batch_range_filter(make_noon_df(days), column, margin)
            ).collect()
        }
        assert required_days <= matched_days
        assert not matched_days & {-1000, 10_000, 20_000}


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_range_join_selects_narrowest_ip_block(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "clickmart.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = Random(7)
    blocks = [
        (n, *sorted(rng.randrange(0, 80_000, 1024) - rng.randrange(2) for _ in "ab"))
        for n in range(40)
    ]
    blocks += [(40, -(2**63), 2**63 - 1), (41, 9, 3), (42, 2**32 - 1, 2**32)]
    addresses = {
        bound + offset
        for block in blocks[:40]
        for bound in block[1:]
        for offset in (-1, 0, 1)
    }
    addresses = {address for address in addresses if address >= 0} | {2**32 - 1, 2**31}

    def find_narrowest_block(address: int) -> int:
        return min(
            (last - first, n) for n, first, last in blocks if first <= address <= last
        )[1]

    blocks_df = make_dataframe(
        spark, blocks, block_id="bigint", first_ip="bigint", last_ip="bigint"
    )
    addresses_df = make_dataframe(spark, zip([*addresses, None]), address="bigint")
    blocks_df = blocks_df.withColumn("n", col("block_id"))
    actual = with_block_attributes(
        addresses_df, col("address"), blocks_df, ["n"]
    ).collect()
    assert len(actual) == len(addresses) + 1
    assert dict(actual) == {None: None} | {
        address: find_narrowest_block(address) for address in addresses
    }


@pytest.mark.parametrize(
    ("size", "chunk_length"), [(3, 12), (5, 25), (100, 25), (10, 1), (70, 3)]
)
def test_common_paths_are_independent_of_chunk_length(
    spark, awkward_dir, size, chunk_length
):
    paths_df = common_paths(
        read_table(spark, awkward_dir, "raw_events"), size, chunk_length
    )
    sql = f"SELECT * FROM session_paths WHERE position <= {size}"
    assert_same_rows(paths_df, select(sql, awkward_dir, uses="session_paths"))


def test_ties_between_long_paths_are_broken_by_suffix(spark, folder_of):
    def make_session(device: str, *suffix: str) -> list[dict]:
        event_types = [*["search", "view"] * 2000, *suffix]
        return [
            event(device, n * MINUTE, event_type)
            for n, event_type in enumerate(event_types)
        ]

    events = (
        make_session("a", "z")
        + make_session("b", "y")
        + make_session("c")
        + [event("d", 0, "a>b")]
    )
    events += [event("e", 0, "a"), event("e", 1, "b")]
    paths_df = common_paths(
        read_table(spark, folder_of(raw_events=events), "raw_events"), 3
    )
    actual = [
        (row.sessions, len(row.path), row.path[-3:])
        for row in sorted(paths_df.collect())
    ]
    assert actual == [(2, 3, "a>b"), (1, 23_999, "iew"), (1, 24_001, "w>y")]


def test_burst_requires_ten_distinct_timestamps_in_under_a_minute(spark, folder_of):
    start = 16 * MINUTE - 30 * SECOND
    timestamps = [start + n * SECOND for n in range(9)]
    events = [event("fast", millis) for millis in [*timestamps, start + MINUTE - 1]]
    events += [
        event("slow", millis) for millis in [*timestamps, *timestamps, start + MINUTE]
    ]
    (burst,) = collect_records(bot_bursts(spark, folder_of(raw_events=events)))
    assert (burst["device_id"], burst["peak_load"], burst["burst_times"]) == (
        "fast",
        10,
        1,
    )


def test_spike_threshold_is_exclusive(spark, folder_of):
    def make_views(store_id: int, last_hour_views: int) -> list[dict]:
        hourly_views = [*[0, 4] * 84, last_hour_views]
        return [
            {"store_id": store_id, "time_stamp": T0 + hour * HOUR}
            for hour, views in enumerate(hourly_views)
            for _ in range(views)
        ]

    hourly_df = traffic_spikes(
        spark, folder_of(wh_fact_view=make_views(1, 10) + make_views(2, 11))
    )
    (spike,) = collect_records(hourly_df.filter("is_spike"))
    assert (spike["store_id"], spike["baseline_mean"], spike["baseline_stddev"]) == (
        2,
        2.0,
        2.0,
    )
