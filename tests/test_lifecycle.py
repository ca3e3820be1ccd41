"""Test warehouse compaction, retention and erasure, including interrupted runs."""

import json
from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from clickmart.plans.upkeep import lifecycle
from clickmart.schemas import ENVELOPE
from clickmart.sources import storage
from clickmart.sources.compaction import compact
from clickmart.sources.folders import AppendTable
from clickmart.sources.storage import Storage
from tests.columns import make_dataframe, dataframe_from_dicts
from tests.folders import DAY, event, make_message

STREAM = "00000000-0000-0000-0000-000000000000"
BATCHES = [
    [
        event("1", 0, user_id_db="11", ip="secret"),
        event("2", 0, user_id_db="12"),
        {},
        {},
    ],
    [event("1", DAY, user_id_db="12", ip="secret"), event("3", 0, user_id_db="13")],
    [event("2", 2 * DAY, user_id_db="12")],
]


def data_files(warehouse_dir: Path, table: str) -> list[Path]:
    """List all data files of a table, including hidden ones."""
    return list((warehouse_dir / f"wh_{table}.parquet").rglob("part-*.parquet"))


def count_values_on_disk(warehouse_dir: Path, table: str, column: str) -> Counter:
    tables = (
        pq.ParquetFile(file).read([column]) for file in data_files(warehouse_dir, table)
    )
    return Counter(value for rows in tables for value in rows[column].to_pylist())


@pytest.fixture
def despite_crashes(monkeypatch):
    """Return a runner that injects a crash after each rename and retries until the job succeeds."""
    original_rename = Storage.rename

    def rename_and_crash(*args) -> None:
        original_rename(*args)
        raise InterruptedError

    def run_with_retries(job) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(Storage, "rename", rename_and_crash)
            for crash_count in count():
                assert crash_count < 20, "The job makes no progress"
                try:
                    job()
                except InterruptedError:
                    continue
                assert crash_count > 0
                return

    return run_with_retries


def test_compaction_distributes_identical_rows_and_skips_large_files(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), {"id": "bigint"})
    table.append(spark.range(5000, numPartitions=1), "large")
    table.append(spark.range(800, numPartitions=16).selectExpr("1 AS id"), "small")
    large_batch, small_batch = table.folders()
    file_counts = []
    original_replace = table.replace

    def replace_and_record_file_count(old_folders, df) -> None:
        original_replace(old_folders, df)
        file_counts.append(table.folders()[1].files)

    table.replace = replace_and_record_file_count
    compact(table, file_bytes=small_batch.total_bytes // 3 + 1)
    assert file_counts == [3, 1] and table.folders()[0] == large_batch
    assert table.read().count() == 5800


def test_files_from_previous_run_are_hidden_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path / "wh_things.parquet"), {"id": "int"})
    table.append(make_dataframe(spark, [(1,)], id="int"), "earlier")
    monkeypatch.setattr(storage, "_made", set())
    table.append(make_dataframe(spark, [(2,)], id="int"), "own")
    with pytest.raises(PermissionError):
        Storage(spark, table.path).remove(f"{table.path}/batch=earlier")
    table.replace(table.folders(), make_dataframe(spark, [(3,)], id="int"))
    assert [row.id for row in spark.read.parquet(table.path).collect()] == [3]
    assert count_values_on_disk(tmp_path, "things", "id") == {1: 1, 3: 1}
    assert table.holds("earlier") and table.holds("own") and not table.holds("other")


def test_device_is_opted_out_only_if_latest_consent_is_explicitly_false(spark):
    def make_payload(device: str, members: str, suffix: str = "") -> bytes:
        return f'{{"device_id": {json.dumps(device)}, {members}}}{suffix}'.encode()

    # The edge-case payloads are synthetic test data.
    payloads = [
        *(event("1", 0, consent=True), event("1", 1, consent=False), event("1", 2)),
        *(event("2", 0, consent=True), event("2", 0, consent=False)),
        *(event("03", 0, consent=False), event("3", 1, consent=True)),
        make_payload("4", '"consent": true, "\\u0063onsent": false, "x": NaN'),
        *(event("5", 0, consent=True), {"device_id": "5", "consent": False}),
        *(
            event("6", 0, consent="false"),
            event("6", 0, consent=0),
            event("6", 0, Consent=False),
        ),
        make_payload("7", '"consent": false, "consent": "no"'),
        make_payload("8", '"consent": false', " trailing"),
        event("9", 0, settings={"consent": False}),
        *(
            event(placeholder_id, 0, consent=False)
            for placeholder_id in (None, "", "42")
        ),
    ]
    messages_df = dataframe_from_dicts(
        spark, [make_message(*item) for item in enumerate(payloads)], ENVELOPE
    )
    assert sorted(
        key for (key,) in lifecycle.find_opted_out_devices(messages_df).collect()
    ) == [1, 2, 3, 4]
