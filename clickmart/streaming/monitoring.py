"""Streaming jobs that monitor a topic's offset ranges, lost offsets and late messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    raise_error,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.times import MINUTE, SECOND
from clickmart.operators.events import decode_events, timed
from clickmart.operators.joins import lookup
from clickmart.operators.timeline import RunningAggregate, with_running_aggregates
from clickmart.schemas import POSITION_COLUMNS
from clickmart.session import cached, scratch_folder
from clickmart.sources.folders import AppendTable
from clickmart.sources.topics import Topic, local_topic
from clickmart.sources.upserts import UpsertTable
from clickmart.streaming.runner import Run, start_batches
from clickmart.streaming.tally import IncrementalAggregate

OFFSET_RANGE_SCHEMA = {
    "msg_partition": "bigint",
    "messages": "bigint",
    "first_offset": "bigint",
    "last_offset": "bigint",
    "lost_offsets": "bigint",
    "value_bytes": "bigint",
    "first_time": "timestamp",
    "last_time": "timestamp",
}

LATE_MESSAGE_SCHEMA = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "event_time": "timestamp",
    "high_mark": "timestamp",
    "seconds_behind": "double",
}

_PROGRESS = IncrementalAggregate(
    keys={"msg_partition": "bigint"}, measures={"reached": F.max, "passed": F.max}
)

# Event times further ahead of the message timestamp than this indicate clock skew and are ignored.
CLOCK_TOLERANCE = 5 * MINUTE
ALLOWED_LATENESS = 10 * MINUTE

_OFFSETS_PER_SLICE = 2**16


def offset_range_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of ``start_topic_scan``."""
    return UpsertTable(
        spark, f"{folder}/extents", OFFSET_RANGE_SCHEMA, ["msg_partition"]
    )


def start_topic_scan(
    spark: SparkSession, topic: Topic, folder: str, run: Run
) -> StreamingQuery:
    """Track each partition's size, offset range and lost offsets in a single state row."""
    message_count = count("*")
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    partition_stats = (
        topic.read_stream(spark)
        .groupBy("msg_partition")
        .agg(
            message_count.alias("messages"),
            min_offset.alias("first_offset"),
            max_offset.alias("last_offset"),
            (max_offset - min_offset + 1 - message_count).alias("lost_offsets"),
            coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
    )
    table = offset_range_table(spark, folder)

    def upsert_batch(updates: DataFrame, batch_id: str) -> None:
        with cached(updates):
            # Force evaluation so Spark commits state even if the table already has this batch.
            updates.count()
            table.upsert(updates, batch_id)

    return start_batches(partition_stats, upsert_batch, run, "update")


def topic_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the local topic from its earliest offset and return per-partition statistics."""
    work_dir = work_dir or scratch_folder(spark, "scan")
    start_topic_scan(
        spark, local_topic(data_dir), work_dir, Run.once(work_dir)
    ).awaitTermination()
    return offset_range_table(spark, work_dir).read()


def late_message_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the output table of ``start_late_events``."""
    return AppendTable(spark, f"{folder}/late", LATE_MESSAGE_SCHEMA)


def start_late_events(
    spark: SparkSession, topic: Topic, folder: str, run: Run
) -> StreamingQuery:
    """Record events that are more than ten minutes behind their partition's high-water mark.

    The high-water mark is the maximum event time at any lower offset. It is computed as a running
    maximum over offset slices within a batch and persisted in a table between batches. The topic
    is therefore read in offset order, regardless of its batch limit. A message arriving below an
    already processed offset fails the query, since it would invalidate earlier high-water marks.
    """
    late_table = late_message_table(spark, folder)
    progress = _PROGRESS.table(spark, f"{folder}/progress")

    def record_late_events(messages: DataFrame, batch_id: str) -> None:
        if progress.holds(batch_id):
            return
        events = timed(
            decode_events(
                messages, ["time_stamp"], keep=[*POSITION_COLUMNS, "msg_time"]
            )
        )
        valid_events = events.filter(
            col("at") <= unix_micros("msg_time") + CLOCK_TOLERANCE
        )
        with cached(valid_events.select(*POSITION_COLUMNS, "at")) as batch_events:
            # Write progress last so that a retried batch uses the same prior high-water marks.
            late_table.append(
                _find_late_events(batch_events, progress.read()), batch_id
            )
            updates = batch_events.withColumnsRenamed(
                {"at": "reached", "msg_offset": "passed"}
            )
            _PROGRESS.add(progress, updates, batch_id)

    return start_batches(
        topic.in_offset_order().read_stream(spark), record_late_events, run
    )


def _find_late_events(events: DataFrame, progress: DataFrame) -> DataFrame:
    preceding_max = RunningAggregate(F.max, col("at"), inclusive=False)
    events_with_max = with_running_aggregates(
        events,
        ["msg_partition"],
        ["msg_offset"],
        _OFFSETS_PER_SLICE,
        batch_mark=preceding_max,
    )
    order_error = raise_error("Messages arrived below offsets that were already judged")
    stored_max = when(col("msg_offset") < col("passed"), order_error).otherwise(
        col("reached")
    )
    high_water_mark = greatest("batch_mark", stored_max)
    lateness = high_water_mark - col("at")
    return (
        lookup(events_with_max, progress, ["msg_partition"])
        .filter(lateness > ALLOWED_LATENESS)
        .select(
            *POSITION_COLUMNS,
            timestamp_micros("at").alias("event_time"),
            timestamp_micros(high_water_mark).alias("high_mark"),
            (lateness / SECOND).alias("seconds_behind"),
        )
    )


def stream_late_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the local topic and return the messages that exceed the allowed lateness."""
    work_dir = work_dir or scratch_folder(spark, "late-events")
    start_late_events(
        spark, local_topic(data_dir), work_dir, Run.once(work_dir)
    ).awaitTermination()
    return late_message_table(spark, work_dir).read()
