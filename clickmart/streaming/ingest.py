"""Streaming jobs that validate and deduplicate events for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.payloads import ACCEPTED, payload_outcome
from clickmart.functions.text import is_non_empty
from clickmart.operators.events import curate_messages, decode_events
from clickmart.operators.joins import union_all
from clickmart.schemas import CURATED, ENVELOPE, POSITION_COLUMNS
from clickmart.session import cached, scratch_folder
from clickmart.sources.folders import AppendTable
from clickmart.sources.topics import Topic, external_topic, local_topic
from clickmart.streaming.relay import reject_table
from clickmart.streaming.runner import BatchHandler, Run, start_batches, start_stateful

_SOURCE_METADATA_COLUMNS = (*POSITION_COLUMNS, "msg_time")


def event_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a table of curated events with their source partition, offset and timestamp."""
    return AppendTable(
        spark,
        path,
        {**{name: ENVELOPE[name] for name in _SOURCE_METADATA_COLUMNS}, **CURATED},
    )


def start_validated_ingest(
    spark: SparkSession,
    topic: Topic,
    events: AppendTable,
    quarantine: AppendTable,
    run: Run,
) -> StreamingQuery:
    """Curate messages with valid JSON payloads and quarantine the rest with their raw bytes."""

    def ingest_batch(messages: DataFrame, batch_id: str) -> None:
        is_valid = col("reason") == ACCEPTED
        with cached(messages):
            quarantine.append(messages.filter(~is_valid), batch_id)
            events.append(
                curate_messages(
                    messages.filter(is_valid), keep=_SOURCE_METADATA_COLUMNS
                ),
                batch_id,
            )

    classified = topic.read_stream(spark).withColumn(
        "reason", payload_outcome(col("msg_value"))
    )
    return start_batches(classified, ingest_batch, run)


def validated_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the external topic through validation and return the curated table."""
    work_dir = work_dir or scratch_folder(spark, "ingest")
    events = event_table(spark, f"{work_dir}/events")
    quarantine = reject_table(spark, f"{work_dir}/quarantine")
    topic = external_topic(data_dir)
    start_validated_ingest(
        spark, topic, events, quarantine, Run.once(work_dir)
    ).awaitTermination()
    return events.read().drop("msg_time")


def start_deduplication(
    spark: SparkSession, topic: Topic, handler: BatchHandler, run: Run
) -> StreamingQuery:
    """Call ``handler`` with each batch's curated events, deduplicated by ID across batches.

    Events without an ID always pass through. A running count per ID is kept in the state store,
    and an ID is new if that count equals its count in the batch. Each batch therefore touches only
    its own IDs, and partial aggregation reduces a hot key to one row per task. The earliest
    message is selected, so retries are deterministic.

    State is never evicted. A watermark would bound it but would drop late messages, and a single
    message with clock skew could make all subsequent messages late.
    """
    messages = topic.read_stream(spark).select(*_SOURCE_METADATA_COLUMNS, "msg_value")
    ids = decode_events(messages, ["_id"]).filter(is_non_empty("_id"))
    id_counts = ids.groupBy(col("_id").alias("original_id")).agg(
        count("*").alias("copies")
    )

    def deduplicate_batch(df: DataFrame, batch_id: str) -> None:
        batch_events = df.filter("copies IS NULL").drop("copies")
        earliest = min_by(
            struct("*"), struct("msg_time", "msg_offset", "msg_partition")
        )
        new_events = (
            batch_events.filter(is_non_empty("original_id"))
            .groupBy("original_id")
            .agg(earliest.alias("first"), count("*").alias("copies"))
            .join(df.select(id_counts.columns), id_counts.columns, "left_semi")
        )
        events_without_id = batch_events.filter("coalesce(original_id, '') = ''")
        handler(new_events.select("first.*").unionByName(events_without_id), batch_id)

    events = curate_messages(messages, keep=_SOURCE_METADATA_COLUMNS)
    return start_stateful(union_all([events, id_counts]), deduplicate_batch, run)


def start_dedup(
    spark: SparkSession, topic: Topic, events: AppendTable, run: Run
) -> StreamingQuery:
    """Append events deduplicated by ID. Events without an ID are always kept."""
    return start_deduplication(spark, topic, events.append, run)


def stream_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the local topic and return the deduplicated events."""
    work_dir = work_dir or scratch_folder(spark, "dedup")
    events = event_table(spark, f"{work_dir}/events")
    start_dedup(
        spark, local_topic(data_dir), events, Run.once(work_dir)
    ).awaitTermination()
    return events.read().select("original_id", *POSITION_COLUMNS, "event_time")
