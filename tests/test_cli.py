"""Tests for the CLI, using directory-backed topics."""

import re

import pytest

from clickmart import cli
from clickmart.jobs import all_jobs
from clickmart.sources.topics import FolderTopic
from clickmart.statements import build_statement
from clickmart.streaming.counts import category_count_table
from tests.compare import assert_same_rows, run_sql
from tests.folders import make_message


@pytest.fixture
def clickmart(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    return lambda command: cli.main(command.split())


def test_live_command_writes_category_counts(spark, clickmart, awkward_dir, tmp_path):
    clickmart(
        f"live category-counts --once --source {awkward_dir}/view_messages.parquet"
        f" --data-dir {awkward_dir} --folder {tmp_path} --checkpoint {tmp_path}/checkpoint"
    )
    expected = run_sql(build_statement("stream_category_counts"), awkward_dir)
    assert_same_rows(category_count_table(spark, str(tmp_path)).read(), expected)


def test_run_command_writes_job_output(spark, clickmart, awkward_dir, tmp_path):
    clickmart(f"run session_paths {awkward_dir} --output {tmp_path}/paths")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/paths"),
        run_sql(build_statement("session_paths"), awkward_dir),
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("run no_such_job data", "no job"),
        ("run dim_user data --work-dir out", "takes no work_dir"),
        ("load --checkpoint position", "KAFKA_BOOTSTRAP_SERVERS must be set"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    clickmart, monkeypatch, line, complaint
):
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    with pytest.raises(SystemExit, match=complaint):
        clickmart(line)


def test_jobs_command_lists_all_jobs_with_descriptions(clickmart, capsys):
    clickmart("jobs")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


def test_repair_resends_skipped_messages_once_regardless_of_timestamps(
    spark, clickmart, folder_of
):
    records = [
        (0, b"lost"),
        (1, b"arrived"),
        (2, b"twice"),
        (3, b"under way"),
        (4, b"twice"),
    ]
    source = [
        *(make_message(*record) for record in records),
        make_message(0, b"slow partition", partition=1),
    ]
    local = [make_message(0, b"arrived"), make_message(10**9, b"twice")]
    data_dir = folder_of(source_messages=source, view_messages=local)
    for _ in range(2):
        clickmart(
            f"repair --source {data_dir}/source_messages.parquet"
            f" --local {data_dir}/view_messages.parquet --target {data_dir}/target"
        )
    resent = FolderTopic(f"{data_dir}/target").read(spark).collect()
    assert [row.msg_value for row in resent] == [b"lost"]


@pytest.mark.parametrize(
    ("options", "submitted", "connectors"),
    [
        ("", "", ["spark-sql-kafka-0-10_2.13", "postgresql"]),
        ("--source folder", "", ["postgresql"]),
        ("--source folder --warehouse folder", "", []),
        ("", "--jars own.jar pyspark-shell", []),
    ],
)
def test_adds_connector_packages_only_when_needed(
    monkeypatch, options, submitted, connectors
):
    monkeypatch.setenv("PYSPARK_SUBMIT_ARGS", submitted)
    monkeypatch.setattr(
        cli, "build_session", lambda _name, settings=None: settings or {}
    )
    spark_conf = cli._create_spark_session(
        cli._build_parser().parse_args(f"load --checkpoint c {options}".split())
    )
    assert (
        re.findall(r":([^:,]+):", spark_conf.get("spark.jars.packages", ""))
        == connectors
    )
