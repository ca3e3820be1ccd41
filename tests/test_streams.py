"""Tests that streaming output is independent of micro-batch boundaries, crashes and restarts."""

import shutil
import threading
import time
from contextlib import contextmanager
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickmart.jobs import all_jobs
from clickmart.schemas import ENVELOPE, POSITION_COLUMNS
from clickmart.sources.folders import AppendTable
from clickmart.sources.topics import FolderTopic, local_topic
from clickmart.sources.upserts import UpsertTable
from clickmart.statements import build_statement
from clickmart.streaming.ingest import (
    event_table,
    start_dedup,
    stream_dedup,
    validated_ingest,
)
from clickmart.streaming.monitoring import late_message_table, start_late_events
from clickmart.streaming.relay import reject_table, topic_relay
from clickmart.streaming.runner import Run, start_batches, stop_after_batch
from clickmart.streaming.visitors import start_recently_viewed, stream_sessions
from tests.compare import assert_same_rows, collect_records, run_sql, select
from tests.folders import (
    MINUTE,
    NEW_YEAR,
    make_arrow_table,
    event,
    make_message,
    read_rows,
)

JOBS = all_jobs()

TOPIC_BY_JOB = {
    "topic_relay": "source_messages",
    "relay_to_star": "source_messages",
    "validated_ingest": "source_messages",
    "star_stream_load": "view_messages",
    "stream_dedup": "view_messages",
    "dedup_to_star": "view_messages",
    "topic_scan": "view_messages",
    "daily_aggregate_refresh": "view_messages",
    "stream_store_counts": "view_messages",
    "stream_category_counts": "view_messages",
    "stream_trending_products": "view_messages",
    "stream_sessions": "view_messages",
    "stream_recently_viewed": "view_messages",
    "stream_view_to_cart": "view_messages",
    "stream_late_events": "view_messages",
}


class IncrementalDataFolder:
    """A copy of a data folder in which one topic starts empty and is populated file by file."""

    def __init__(self, data_dir: str, topic: str, root: Path):
        self.data_dir = str(root / "data")
        self.work_dir = str(root / "work")
        shutil.copytree(
            data_dir, self.data_dir, ignore=shutil.ignore_patterns(f"{topic}.*")
        )
        self._topic = Path(self.data_dir, f"{topic}.parquet")
        self._topic.mkdir()
        self._numbers = count()

    def receive(self, messages: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(messages, ENVELOPE),
            self._topic / f"{next(self._numbers)}.parquet",
        )


def split_topic_into_batches(data_dir: str, topic: str) -> list[list[dict]]:
    """Split a topic's messages into four batches in offset order; the last batch is empty."""
    messages = sorted(read_rows(data_dir, topic), key=lambda row: row["msg_offset"])
    batch_size = len(messages) // 3
    return [
        messages[:batch_size],
        messages[batch_size:-batch_size],
        messages[-batch_size:],
        [],
    ]


@pytest.fixture(scope="module", autouse=True)
def frequent_merges():
    """Compact upsert tables on every second write so that a few batches trigger compaction."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(UpsertTable, "fan_in", 2)
        yield


@pytest.fixture(scope="module")
def run_with_crashes():
    """Yield a runner that crashes a job after every write and restarts it until it completes."""
    original_staged = AppendTable.staged
    crash_dirs = set()

    @contextmanager
    def staged_with_crash(table: AppendTable, df, batch: str):
        with original_staged(table, df, batch) as publish:

            def publish_and_crash() -> None:
                publish()
                if table.path.startswith(tuple(crash_dirs)):
                    raise RuntimeError("crash after a write")

            yield publish_and_crash

    def run(job, spark, data_dir: str, work_dir: str):
        crash_dirs.add(work_dir)
        for crash_count in range(20):
            try:
                result = job(spark, data_dir, work_dir)
            except StreamingQueryException as error:
                assert "crash after a write" in str(error)
            else:
                assert crash_count > 0
                crash_dirs.remove(work_dir)
                return result
        raise AssertionError("The stream makes no progress across restarts")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "staged", staged_with_crash)
        yield run


@pytest.fixture(scope="module")
def interrupted(
    spark, awkward_dir, tmp_path_factory, run_with_crashes, start_all, selected_names
):
    """Run each job once per batch on the same checkpoint, injecting crashes in batches 2 and 3."""
    root = tmp_path_factory.mktemp("interrupted")

    def run_in_batches(name: str):
        folder = IncrementalDataFolder(awkward_dir, TOPIC_BY_JOB[name], root / name)
        job = JOBS[name]
        job_args = (spark, folder.data_dir, folder.work_dir)
        for batch_number, messages in enumerate(
            split_topic_into_batches(awkward_dir, TOPIC_BY_JOB[name]), start=1
        ):
            folder.receive(messages)
            result = (
                run_with_crashes(job, *job_args)
                if batch_number in (2, 3)
                else job(*job_args)
            )
        return result.toArrow()

    return start_all(run_in_batches, selected_names)


@pytest.mark.parametrize("name", TOPIC_BY_JOB)
def test_result_is_unaffected_by_batching_crashes_and_restarts(
    interrupted, awkward_dir, name
):
    actual = interrupted[name].result()
    expected = run_sql(build_statement(name), awkward_dir)
    # Deduplication keeps exactly one row per event, but batching decides which; compare keys only.
    dedup_keys = {"stream_dedup": ["original_id"], "dedup_to_star": ["view_id"]}
    columns = dedup_keys.get(name, expected.column_names)
    assert_same_rows(actual.select(columns), expected.select(columns))


def test_dedup_does_not_lose_events_under_clock_skew(spark, empty_dir, tmp_path):
    folder = IncrementalDataFolder(empty_dir, "view_messages", tmp_path)
    deliveries = [("a", 0), ("ahead", 3000), ("b", 1), ("a", 8), ("a", -8)]
    for offset, (event_id, days) in enumerate(deliveries):
        folder.receive(
            [
                make_message(
                    offset, {"_id": event_id}, msg_time=NEW_YEAR + timedelta(days=days)
                )
            ]
        )
        deduplicated_df = stream_dedup(spark, folder.data_dir, folder.work_dir)
    assert sorted(row["msg_offset"] for row in collect_records(deduplicated_df)) == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("start", [start_dedup, start_recently_viewed])
def test_batch_accesses_only_its_own_state_store_keys(
    spark, empty_dir, tmp_path, start
):
    folder = IncrementalDataFolder(empty_dir, "view_messages", tmp_path)
    sink = (
        event_table(spark, f"{tmp_path}/events")
        if start is start_dedup
        else folder.work_dir
    )
    with pytest.MonkeyPatch.context() as patch:
        # Stored rows must not be read between compactions of the result table.
        patch.setattr(UpsertTable, "fan_in", 16)
        patch.setattr(AppendTable, "read", None)
        for keys in (range(2000), range(2000, 2020)):
            views = (event(f"d{n}", 0, _id=f"e{n}", product_id="p") for n in keys)
            folder.receive(
                [make_message(*args) for args in zip(keys, views, strict=True)]
            )
            query = start(
                spark, local_topic(folder.data_dir), sink, Run.once(folder.work_dir)
            )
            query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (2020, 20)
    assert state.customMetrics["rocksdbGetCount"] < 200


def test_late_event_detection_is_independent_of_file_order(
    spark, awkward_dir, tmp_path
):
    folder = IncrementalDataFolder(awkward_dir, "view_messages", tmp_path)
    topic = FolderTopic(local_topic(folder.data_dir).path, max_files_per_batch=1)
    for messages in reversed(split_topic_into_batches(awkward_dir, "view_messages")):
        folder.receive(messages)
    start_late_events(
        spark, topic, folder.work_dir, Run.once(folder.work_dir)
    ).awaitTermination()
    expected = run_sql(build_statement("stream_late_events"), awkward_dir)
    assert_same_rows(late_message_table(spark, folder.work_dir).read(), expected)
    folder.receive([make_message(0, event("d", 0))])
    query = start_late_events(spark, topic, folder.work_dir, Run.once(folder.work_dir))
    with pytest.raises(StreamingQueryException, match="already judged"):
        query.awaitTermination()


def test_late_events_merge_sessions_and_update_start_time(spark, empty_dir, tmp_path):
    folder = IncrementalDataFolder(empty_dir, "view_messages", tmp_path)

    def ingest_and_get_sessions(*minutes: int) -> list[tuple]:
        folder.receive(
            [
                make_message(100 + minute, event("d", minute * MINUTE))
                for minute in minutes
            ]
        )
        rows = collect_records(stream_sessions(spark, folder.data_dir, folder.work_dir))
        minute = timedelta(minutes=1)
        return sorted(
            ((row["session_start"] - NEW_YEAR) / minute, row["events"]) for row in rows
        )

    assert ingest_and_get_sessions(0, 60, 200) == [(0, 1), (60, 1), (200, 1)]
    assert ingest_and_get_sessions(30) == [(0, 3), (200, 1)]
    assert ingest_and_get_sessions(-30, 169) == [(-30, 4), (169, 1), (200, 1)]


@pytest.mark.parametrize(
    ("job", "table", "set_aside"),
    [
        (topic_relay, "rejects", "payload IS NULL"),
        (validated_ingest, "quarantine", "outcome != 'accepted'"),
    ],
)
def test_invalid_messages_are_stored_with_rejection_reason(
    spark, awkward_dir, tmp_path, job, table, set_aside
):
    job(spark, awkward_dir, str(tmp_path))
    stored_df = reject_table(spark, str(tmp_path / table)).read()
    rejected_df = stored_df.select(*POSITION_COLUMNS, "msg_value", "reason")
    sql = f"""
        SELECT msg_partition, msg_offset, msg_value, outcome AS reason
        FROM judged_messages WHERE {set_aside}
    """
    assert_same_rows(
        rejected_df,
        select(sql, awkward_dir, "source_messages AS messages, judged_messages"),
    )


def test_batch_ids_are_unique_across_checkpoints(spark, empty_dir, tmp_path):
    folder = IncrementalDataFolder(empty_dir, "view_messages", tmp_path)
    folder.receive([make_message(0, b"")])
    folder.receive([make_message(1, b"")])
    topic = FolderTopic(local_topic(folder.data_dir).path, max_files_per_batch=1)
    batch_ids = []

    def record_batch_id(df, batch_id: str) -> None:
        batch_ids.extend([batch_id] * df.count())

    for checkpoint in ("first", "first", "second"):
        run = Run.once(str(tmp_path / checkpoint))
        start_batches(topic.read_stream(spark), record_batch_id, run).awaitTermination()
    assert len(batch_ids) == len(set(batch_ids)) == 4


def test_graceful_shutdown_waits_for_running_batch(spark, awkward_dir, tmp_path):
    write_started, row_counts = threading.Event(), []

    def slow_write(df, _batch_id: str) -> None:
        write_started.set()
        time.sleep(1)
        row_counts.append(df.agg(F.count("*")).first()[0])

    query = start_batches(
        local_topic(awkward_dir).read_stream(spark), slow_write, Run(str(tmp_path))
    )
    assert write_started.wait(60)
    stop_after_batch(query)
    assert row_counts == [len(read_rows(awkward_dir, "view_messages"))]
    assert not query.isActive and (tmp_path / "commits" / "0").exists()
