"""Tests for idempotent batch writes, table replacement and scratch directory cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from clickmart.session import materialize, tidy_scratch
from clickmart.sources.folders import InsertOnlyTable
from clickmart.sources.tables import replace_table, write_table
from clickmart.sources.upserts import UpsertTable
from tests.columns import make_dataframe

SCHEMA = {"id": "int", "name": "string"}


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("fan_in", [2, 16])
def test_upsert_keeps_latest_row_per_key(spark, tmp_path, monkeypatch, fan_in):
    monkeypatch.setattr(UpsertTable, "fan_in", fan_in)
    batches = {
        "a": [(1, "one", False), (2, "two", False), (None, "none", False)],
        "b-a": [(1, "uno", False), (2, None, True)],
        "c": [(None, None, False), (3, "three", False)],
        "d": [],
        "e": [(2, "back", False), (3, None, True)],
        "f": [(1, None, True)],
    }
    expected = {}
    for batch_id, rows in batches.items():
        table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
        assert not table.holds(batch_id)
        for input_rows in (rows, [(1, "replayed", False)]):
            table.upsert(
                make_dataframe(spark, input_rows, **SCHEMA, gone="boolean"),
                batch_id,
                gone="gone",
            )
        expected |= {row[0]: row for row in rows}
        assert set(content(table.read())) == {
            row[:2] for row in expected.values() if not row[2]
        }
        assert set(content(table.written_by(batch_id))) == {
            row[:2] for row in rows if not row[2]
        }
    keys_df = make_dataframe(spark, [(None,), (2,), (3,)], id="int")
    assert content(table.read(matching=keys_df)) == [(2, "back"), (None, None)]


def test_compaction_deletes_only_folders_written_by_current_run(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(UpsertTable, "fan_in", 2)

    def write_batch(batch_number: int) -> UpsertTable:
        table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"])
        table.upsert(
            make_dataframe(spark, [(batch_number, "x")], **SCHEMA), str(batch_number)
        )
        return table

    write_batch(1)
    (previous_run_dir,) = tmp_path.iterdir()
    monkeypatch.setattr("clickmart.sources.storage._made", set())
    for batch_number in range(2, 7):
        reopened_table = write_batch(batch_number)
    assert sorted(folder.name[-1] for folder in tmp_path.iterdir()) == [
        "1",
        "4",
        "5",
        "6",
    ]
    assert content(reopened_table.read()) == [
        (batch_number, "x") for batch_number in range(1, 7)
    ]
    assert str(previous_run_dir) in caplog.text


def test_insert_only_table_skips_existing_keys_before_and_after_key_compaction(
    spark, tmp_path
):
    for restart in range(2):
        table = InsertOnlyTable(spark, str(tmp_path), SCHEMA, "id", gather_every=2)
        for batch_number in range(4 * restart, 4 + restart):
            input_rows = [
                (key, str(batch_number)) for key in (None, *range(batch_number + 1))
            ]
            table.append(make_dataframe(spark, input_rows, **SCHEMA), str(batch_number))
    assert content(table.read()) == [
        *((key, str(key)) for key in range(5)),
        (None, "0"),
    ]


def test_replace_table_can_read_existing_rows_and_preserves_them_on_failure(
    spark, tmp_path
):
    existing_df = replace_table(
        make_dataframe(spark, [(1, "old")], **SCHEMA), str(tmp_path), "things"
    )
    with pytest.raises(Exception, match="lost"):
        replace_table(
            existing_df.selectExpr("id", "string(raise_error('lost'))"),
            str(tmp_path),
            "things",
        )
    replace_table(
        existing_df.selectExpr("id + 1 AS id", "'new' AS name"), str(tmp_path), "things"
    )
    (table_dir,) = tmp_path.iterdir()
    assert content(spark.read.parquet(str(table_dir))) == [(2, "new")]


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    stored_df = write_table(
        make_dataframe(spark, [(1, "kept")], **SCHEMA), str(tmp_path), "things"
    )
    with pytest.raises(PySparkException, match="already exists"):
        write_table(make_dataframe(spark, [], **SCHEMA), str(tmp_path), "things")
    assert content(stored_df) == [(1, "kept")]


def test_scratch_cleanup_deletes_only_data_materialized_in_context(spark):
    def get_input_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    existing_dir = get_input_dir(materialize(spark.range(3), "before"))
    with tidy_scratch(spark):
        scoped_dir = get_input_dir(materialize(spark.range(3), "inside"))
        assert scoped_dir.exists()
    assert existing_dir.exists() and not scoped_dir.exists()
