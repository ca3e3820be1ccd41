"""Batch publishing jobs: replay the event archive and copy a topic with a message size limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, struct

from clickmart.functions.payloads import event_json
from clickmart.operators.events import decode_events
from clickmart.schemas import EVENT
from clickmart.session import scratch_folder
from clickmart.sources.publishing import publish, to_messages
from clickmart.sources.tables import read_table
from clickmart.sources.topics import FolderTopic, Topic

MAX_VALUE_BYTES = 8192


def build_event_messages(events: DataFrame) -> DataFrame:
    """Serialize raw events as JSON messages, keyed by device to co-locate each device's events."""
    records = events.select("device_id", event_json(struct(*EVENT)).alias("event"))
    return to_messages(records, key="device_id", value="event")


def message_publish(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish the event archive to a topic, then read back and decode the messages."""
    topic = topic or FolderTopic(scratch_folder(spark, "topic"))
    publish(build_event_messages(read_table(spark, data_dir, "raw_events")), topic)
    fields = ["_id", "time_stamp", "current_url", "option"]
    return decode_events(
        topic.read(spark), fields, keep=["msg_key", "msg_value"]
    ).select(
        col("msg_key").cast("string"),
        col("msg_value").cast("string").alias("payload"),
        col("_id").alias("original_id"),
        "time_stamp",
        "current_url",
        array_size("option").alias("option_count"),
    )


def publish_counts(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Copy external topic records of up to 8 KiB to ``topic`` and return the publish counts."""
    topic = topic or FolderTopic(scratch_folder(spark, "topic"))
    messages = to_messages(
        read_table(spark, data_dir, "source_messages"), "msg_key", "msg_value"
    )
    report = publish(messages, topic, MAX_VALUE_BYTES)
    counts = (
        lit(count).cast("long").alias(name) for name, count in report._asdict().items()
    )
    return spark.range(1, numPartitions=1).select(*counts)
