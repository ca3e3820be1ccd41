"""Test key and time functions against hand-computed values, with ANSI mode on and off."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from clickmart.functions import keys, times
from tests.columns import evaluate, make_dataframe, settings


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_member_key_casts_numeric_ids_to_int(spark):
    expected = {
        "123": 123,
        "-3": -3,
        "+5": 5,
        "007": 7,
        "0" * 40 + "7": 7,
        " 12\t\n": 12,
        "12.7": 12,
        "12.": 12,
        "-0.9": 0,
        ".5": 0,
        ".": 0,
        "2147483647": 2_147_483_647,
        "-2147483648.9": -2_147_483_648,
    }
    assert evaluate(spark, keys.member_key, expected) == expected


def test_member_key_hashes_ids_not_castable_to_int(spark):
    expected = {
        "2147483648": 1_159_393_961,
        "1e3": 1_898_875_834,
        "abc": 1_322_437_556,
        "sku-9": 787_397_620,
        "é": 2_119_106_806,
        "aanwHxEI": -2_147_483_648,
        "": keys.EMPTY_ID_KEY,
        None: keys.NULL_ID_KEY,
    }
    assert evaluate(spark, keys.member_key, expected) == expected


def test_id_number_is_null_for_malformed_numbers(spark):
    raw_ids = ["+", "-", " ", "1 2", "1.2.3", "--1", "0x1F", "١٢", "12 ", "1,5", "12L"]
    assert set(evaluate(spark, keys.id_number, raw_ids).values()) == {None}


def test_member_key_preserves_null_with_keep_null(spark):
    actual = evaluate(
        spark, lambda col: keys.member_key(col, keep_null=True), [None, "", "42"]
    )
    assert actual == {None: None, "": keys.EMPTY_ID_KEY, "42": 42}


def test_event_key_falls_back_to_ip_and_timestamp(spark):
    expected = {
        ("e1", "10.0.0.1", 1_704_585_599_999.0): 1_619_187_924,
        (None, "10.0.0.3", 1_704_585_600_500.0): 510_593_909,
        (None, "10.0.0.4", None): 2_081_552_118,
        (None, None, None): keys.EMPTY_ID_KEY,
    }
    events_df = make_dataframe(
        spark, expected, id="string", ip="string", stamp="double"
    )
    key = keys.event_key(F.col("id"), F.col("ip"), times.event_time(F.col("stamp")))
    assert [row[0] for row in events_df.select(key).collect()] == list(
        expected.values()
    )


def test_event_time_preserves_microseconds_within_years_1_to_9999(spark):
    expected = {
        1_704_585_600_500.5: datetime(2024, 1, 7, 0, 0, 0, 500_500, UTC),
        1_704_585_600_000.001: datetime(2024, 1, 7, 0, 0, 0, 1, UTC),
        -1500.0: datetime(1969, 12, 31, 23, 59, 58, 500_000, UTC),
        -62_135_596_800_000.0: datetime(1, 1, 1, tzinfo=UTC),
        253_402_300_799_999.0: datetime(9999, 12, 31, 23, 59, 59, 999_000, UTC),
        253_402_300_800_000.0: None,
        1.7e18: None,
        float("-inf"): None,
        float("nan"): None,
        None: None,
    }
    assert evaluate(spark, times.event_time, expected, "double") == expected


def test_pre_epoch_timestamps_are_floored(spark):
    def extract_time_parts(epoch_millis):
        timestamp = times.event_time(epoch_millis)
        day_key = keys.day_key(times.utc_date(timestamp))
        return array(
            times.whole_second_millis(timestamp), day_key, times.utc_hour(timestamp)
        )

    expected = {-0.5: [-1000, 19691231, 23], 999.0: [0, 19700101, 0]}
    assert evaluate(spark, extract_time_parts, expected, "double") == expected


def test_weeks_start_on_monday_and_end_with_the_weekend(spark):
    week = [date(2024, 1, day) for day in range(1, 8)]
    weekend_flags = evaluate(spark, times.is_weekend, week, "date")
    assert list(weekend_flags.values()) == [False] * 5 + [True] * 2
    assert set(evaluate(spark, times.week_start, week, "date").values()) == {week[0]}


def test_unit_inference_floors_timestamps_just_below_second_boundary(spark):
    timestamps = [1_704_067_200.999, 1_704_067_200_999.0, 1.7040672009999997e18]
    normalized = evaluate(spark, times.time_in_guessed_unit, timestamps, "double")
    assert set(normalized.values()) == {datetime(2024, 1, 1, tzinfo=UTC)}
