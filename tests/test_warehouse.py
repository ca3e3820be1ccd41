"""Tests for star schema loading and the tables that warehouse jobs write."""

import logging
import shutil
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, rand

from clickmart.operators.events import curate_events
from clickmart.operators.star import key_events, key_sum, star_tables
from clickmart.plans.loading.keys import wide_keys
from clickmart.plans.loading.star import star_decompose
from clickmart.plans.quality.audits import star_integrity_audit
from clickmart.plans.reports.stores import store_hourly_views
from clickmart.plans.upkeep import changes, copies, dimensions, locations
from clickmart.schemas import DIMENSION_KEYS, EVENT, FACT_TABLE, STAR
from clickmart.sources.tables import read_table
from tests.columns import settings, dataframe_from_dicts
from tests.compare import assert_same_rows, collect_records, select
from tests.folders import DAY, event

FIRST_BATCH = [
    event("a", 5, user_id_db="11", email_address="later@example.com", product_id="1"),
    event("a", 0, user_id_db="011", email_address="first@example.com", product_id="1"),
    {},
]
SECOND_BATCH = [
    event("b", DAY, user_id_db="11", email_address="new@example.com", product_id="2"),
    {},
]


def make_curated_events(spark, events):
    return curate_events(dataframe_from_dicts(spark, events, EVENT))


def test_dimensions_do_not_depend_on_row_order(spark, awkward_dir):
    keyed_df = key_events(curate_events(read_table(spark, awkward_dir, "raw_events")))
    baseline = star_tables(keyed_df)
    shuffled = star_tables(keyed_df.repartition(7, rand(1)))
    for name in DIMENSION_KEYS:
        assert_same_rows(shuffled[name], baseline[name])


@pytest.mark.parametrize("job", [store_hourly_views])
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_result)


@pytest.mark.parametrize(
    ("job", "table"),
    [(store_hourly_views, "store_hours"), (changes.dim_user_upsert, "wh_dim_user")],
)
def test_replaced_table_is_plain_parquet_after_two_runs(
    spark, awkward_dir, tmp_path, job, table
):
    job(spark, awkward_dir, str(tmp_path))
    result_df = job(spark, awkward_dir, str(tmp_path)).drop("previous_email", "action")
    assert [entry.name for entry in tmp_path.iterdir()] == [f"{table}.parquet"]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/{table}.parquet"), result_df)


def test_single_pass_dimensions_match_star_tables(spark, awkward_dir, tmp_path):
    star_decompose(spark, awkward_dir, str(tmp_path))
    tables = star_tables(
        key_events(curate_events(read_table(spark, awkward_dir, "raw_events")))
    )
    for name in DIMENSION_KEYS:
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/wh_{name}.parquet"), tables[name]
        )


def test_end_of_day_timestamp_does_not_round_to_next_day(spark):
    keyed_df = key_events(
        make_curated_events(spark, [{"time_stamp": 1704067199999.9998}])
    )
    fact = star_tables(keyed_df)[FACT_TABLE].first()
    assert (fact.time_stamp, fact.date_id) == (1704067199000, 20231231)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_key_sum_raises_on_64_bit_overflow(spark, ansi):
    ansi_mode = settings(spark, {"spark.sql.ansi.enabled": ansi})
    with ansi_mode, pytest.raises(Exception, match="exceeds 64 bits"):
        spark.range(2).agg(key_sum(lit(2**62))).collect()


def test_wide_keys_have_no_collisions(spark, data_dir):
    keys_df = wide_keys(spark, data_dir)
    sql = """
        SELECT DISTINCT field, raw_id, key_value AS old_key
        FROM archive_id_keys WHERE raw_id IS NOT NULL
    """
    assert_same_rows(
        keys_df.drop("wide_key"), select(sql, data_dir, uses="archive_id_keys")
    )
    assert keys_df.agg(count_distinct("wide_key") == count("*")).first()[0]


def test_wide_key_does_not_depend_on_other_rows(spark, awkward_dir, folder_of):
    single_key_df = wide_keys(spark, folder_of(raw_events=[{"store_id": "07"}]))
    assert_same_rows(
        wide_keys(spark, awkward_dir).filter("raw_id = '07'"), single_key_df
    )


def test_compaction_keeps_whole_rows_and_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")
    key_count = dimensions.dimension_compact(spark, awkward_dir, first_run_dir).count()
    second_run_df = dimensions.dimension_compact(spark, first_run_dir, second_run_dir)
    assert (
        second_run_df.count()
        == second_run_df.filter("stored_rows = 1").count()
        == key_count
    )
    for name in DIMENSION_KEYS:
        compacted_df = read_table(spark, first_run_dir, f"wh_{name}")
        assert compacted_df.exceptAll(
            read_table(spark, awkward_dir, f"wh_{name}")
        ).isEmpty()
        assert_same_rows(read_table(spark, second_run_dir, f"wh_{name}"), compacted_df)


def test_dim_user_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = changes.dim_user_upsert(spark, awkward_dir, str(tmp_path))
    second_run_df = changes.dim_user_upsert(spark, awkward_dir, str(tmp_path))
    assert {row["action"] for row in collect_records(second_run_df)} == {"keep"}
    assert_same_rows(
        second_run_df.select(*STAR["dim_user"]), first_run_df.select(*STAR["dim_user"])
    )


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (copies.fact_replay_cleanup, "wh_fact_view", list(STAR[FACT_TABLE])),
        (copies.redelivery_dedup, "raw_events", ["id", "device_id", "product_id"]),
        (
            locations.fact_location_fill,
            "wh_fact_view",
            ["view_id", "ip_address", "location_id"],
        ),
    ],
)
def test_rewritten_table_matches_job_report(
    spark, awkward_dir, tmp_path, job, table, columns
):
    report_df = job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_table(spark, str(tmp_path), table).select(columns),
        report_df.select(columns),
    )


def test_deduplicated_events_keep_all_their_fields(spark, awkward_dir, tmp_path):
    copies.redelivery_dedup(spark, awkward_dir, str(tmp_path))
    deduplicated_df = read_table(spark, str(tmp_path), "raw_events")
    assert deduplicated_df.exceptAll(
        read_table(spark, awkward_dir, "raw_events")
    ).isEmpty()


def test_location_dimension_has_one_row_per_referenced_location(
    spark, awkward_dir, tmp_path
):
    facts_df = locations.fact_location_fill(spark, awkward_dir, str(tmp_path))
    dim_location_df = spark.read.parquet(str(tmp_path / "wh_dim_location.parquet"))
    assert_same_rows(
        dim_location_df.select("location_id"),
        facts_df.select("location_id").dropna().distinct(),
    )


def test_backfilled_dimension_names_are_stored(spark, awkward_dir, tmp_path):
    report_df = dimensions.dimension_names_fill(spark, awkward_dir, str(tmp_path))
    for name in ("dim_product", "dim_store"):
        expected_df = report_df.filter(col("dimension") == name).select(
            "key_value", "name"
        )
        assert_same_rows(
            read_table(spark, str(tmp_path), f"wh_{name}"),
            expected_df.toDF(*STAR[name]),
        )


def test_inferred_members_resolve_all_orphan_facts(spark, folder_of, tmp_path):
    date_ids = [20240106, 10101, 20240230, None]
    facts = [
        dict.fromkeys(DIMENSION_KEYS.values(), 7) | {"date_id": date_id}
        for date_id in date_ids
    ]
    data_dir = folder_of(wh_fact_view=facts)
    output_dir = str(tmp_path / "filled")
    dimensions.orphan_members_fill(spark, data_dir, output_dir)
    shutil.copy(f"{data_dir}/wh_fact_view.parquet", output_dir)
    assert {
        audit["orphan_facts"]
        for audit in collect_records(star_integrity_audit(spark, output_dir))
    } == {0}
    dates_df = read_table(spark, output_dir, "wh_dim_date").selectExpr(
        "date_id", "string(full_date)"
    )
    assert dict(dates_df.collect()) == {
        20240106: "2024-01-06",
        10101: "0001-01-01",
        20240230: None,
    }
