"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from clickmart.jobs import all_jobs
from clickmart.operators.events import decode_events, product_events
from clickmart.operators.joins import (
    broadcast_if_small,
    lookup,
    salted_lookup,
    tiled_join,
)
from clickmart.operators.pruning import batch_range_filter
from clickmart.sources.tables import read_table
from clickmart.sources.upserts import UpsertTable
from tests.columns import settings

JOBS = all_jobs()


def physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "payload_validate",
        "event_decode",
        "event_curate",
        "fact_view",
        "browser_enrich",
        "browser_long_tail",
    ],
)
def test_row_level_jobs_have_no_shuffle_or_python_udf(spark, sample_dir, name):
    assert not re.search(
        "Exchange|Python", physical_plan(JOBS[name](spark, sample_dir))
    )


def test_fact_location_fill_does_not_shuffle_facts(spark, sample_dir):
    assert "Exchange hashpartitioning" not in physical_plan(
        JOBS["fact_location_fill"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("star_decompose", 1),
        ("fact_location_fill", 0),
        ("device_sessions", 0),
        ("cart_abandonment", 0),
        ("category_revenue_daily", 0),
        ("page_entry_exit", 0),
        ("purchase_funnel", 0),
        ("last_touch_attribution", 0),
        ("top_products_daily", 0),
    ],
)
def test_job_result_does_not_rescan_source_tables(spark, sample_dir, name, scans):
    assert physical_plan(JOBS[name](spark, sample_dir)).count(f"{sample_dir}/") == scans


def test_time_filters_are_pushed_down_regardless_of_timestamp_encoding(spark, tmp_path):
    df = spark.range(3).selectExpr("timestamp_seconds(id * 1000000) AS seen")
    table = UpsertTable(spark, str(tmp_path), {"seen": "timestamp"}, ["seen"])
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        table.upsert(df, "first")
    filtered_df = table.read(where=batch_range_filter(df.limit(1), "seen"))
    assert filtered_df.count() == 1 and "LessThan(_seen_micros," in physical_plan(
        filtered_df
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(600).selectExpr("IF(id < 500, 0, id) AS key", "id AS x")
    right_df = spark.range(550).selectExpr("IF(id < 400, 0, id) AS key", "id AS y")
    pairs_df = tiled_join(left_df, right_df, ["key"], 50).withColumn(
        "task", spark_partition_id()
    )
    sizes = [
        size
        for _, size in pairs_df.groupBy("task").agg(count_distinct("x", "y")).collect()
    ]
    assert (
        sum(sizes) == pairs_df.count() == 500 * 400 + 50 and max(sizes) < sum(sizes) / 4
    )


def test_payload_is_parsed_once_when_filtered(spark, sample_dir):
    events_df = decode_events(read_table(spark, sample_dir, "view_messages"))
    assert (
        physical_plan(product_events(events_df, "cart_add")).count(
            "from_json(StructField(_id"
        )
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "ReadSchema: struct<store_id:string>" in physical_plan(
        JOBS["dim_store"](spark, sample_dir)
    )
    transitions_plan = physical_plan(JOBS["product_transitions"](spark, sample_dir))
    (pushed_filters,) = set(re.findall(r"PushedFilters: \[(.*?)\]", transitions_plan))
    assert (
        "EqualTo(collection,product_view)" in pushed_filters
        and "LessThan(time_stamp" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["top_products_daily", "top_referrers_daily", "product_coviews"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "bot_bursts",
        "cart_abandonment",
        "category_revenue_daily",
        "dim_device_history",
        "last_touch_attribution",
        "login_backfill",
        "product_transitions",
        "recommendation_uptake",
    ],
)
def test_time_ordered_windows_are_partitioned_by_time_slice(spark, sample_dir, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)\bat#\d+L [AD]",
        physical_plan(JOBS[name](spark, sample_dir)),
    )
    assert windows and all("_slice#" in keys for keys in windows)


def test_lookup_against_aggregate_uses_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "64",
    }
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with settings(spark, skew_join_conf):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.max("value"), F.max("count")
        )
        assert joined_df.collect()[0][1] == 100_000
        assert "skew=true" in physical_plan(joined_df)


def test_salted_lookup_distributes_identical_rows_without_aqe(spark):
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    df = spark.range(400_000, numPartitions=32).selectExpr(
        "IF(id % 4 = 0, id, NULL) AS key"
    )
    key_counts_df = df.groupBy("key").count()
    lookup_df = key_counts_df.filter("key IS NULL OR key % 8 = 0")
    with settings(spark, no_aqe_conf):
        joined_df = salted_lookup(df, lookup_df, ["key"], key_counts_df)
        partition_sizes_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 120_000
        actual = dict(joined_df.groupBy(col("count").alias("found")).count().collect())
    assert actual == {300_000: 300_000, 1: 50_000, None: 50_000}


@pytest.mark.parametrize(
    ("limit", "join"), [(2000, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr("clickmart.operators.joins.MAX_BROADCAST_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = broadcast_if_small(spark.range(100), "numbers")
        assert join in physical_plan(lookup(spark.range(1000), lookup_df, ["id"]))
