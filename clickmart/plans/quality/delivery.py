"""Reconcile relay deliveries against the external topic and republish lost payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    unix_micros,
    when,
)

from clickmart.functions.payloads import encoding_error
from clickmart.functions.times import HOUR, MINUTE, SECOND, window_start
from clickmart.operators.joins import broadcast_if_small, lookup, union_all
from clickmart.schemas import POSITION_COLUMNS
from clickmart.session import materialize, materialize_with_metrics, scratch_folder
from clickmart.sources.publishing import publish
from clickmart.sources.tables import read_table
from clickmart.sources.topics import FolderTopic, Topic, external_topic, local_topic

SLOW_DELIVERY_THRESHOLD = 10 * MINUTE


def _with_payload_digest(messages: DataFrame) -> DataFrame:
    """Filter to the messages the relay should forward and add each payload's SHA-256 digest."""
    value = col("msg_value")
    valid_messages = messages.filter(encoding_error(value).isNull())
    return valid_messages.withColumn("payload_sha256", sha2(value, 256))


def match_deliveries(source: DataFrame, local: DataFrame) -> DataFrame:
    """Return each payload's count and earliest time in both topics. Only digests are shuffled."""
    sent = _with_payload_digest(source).selectExpr(
        "payload_sha256", "msg_time AS sent_at"
    )
    received = _with_payload_digest(local).selectExpr(
        "payload_sha256", "msg_time AS received_at"
    )
    return (
        union_all([sent, received])
        .groupBy("payload_sha256")
        .agg(
            count("sent_at").alias("source_copies"),
            count("received_at").alias("local_copies"),
            F.min("sent_at").alias("sent_at"),
            F.min("received_at").alias("received_at"),
        )
    )


def _read_relay_topics(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("source_messages", "view_messages")
    ]


def relay_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payload counts between topics to flag missing and duplicate deliveries."""
    sent = col("source_copies")
    received = col("local_copies")
    status = (
        when(sent == 0, "not_in_source")
        .when(received < sent, "missing")
        .when(received > sent, "duplicated")
        .otherwise("ok")
    )
    deliveries = match_deliveries(*_read_relay_topics(spark, data_dir))
    return deliveries.select("payload_sha256", sent, received, status.alias("status"))


def relay_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly delivery counts and latency to detect relay stalls."""
    latency = unix_micros("received_at") - unix_micros("sent_at")
    return (
        match_deliveries(*_read_relay_topics(spark, data_dir))
        .dropna(subset="sent_at")
        .groupBy(window_start(col("sent_at"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("payloads"),
            count(latency).alias("delivered"),
            count_if(latency > SLOW_DELIVERY_THRESHOLD).alias("slow"),
            (avg(latency) / SECOND).alias("mean_seconds"),
            (F.max(latency) / SECOND).alias("max_seconds"),
        )
    )


def find_lost_payloads(
    source: DataFrame, local: DataFrame, repaired: DataFrame
) -> DataFrame:
    """Return one ``msg_value`` per skipped payload that is in neither ``local`` nor ``repaired``.

    Each source partition's high-water mark is its highest delivered offset; later messages are
    still pending. Only payloads sent exactly once advance the mark, and timestamps are not used.
    """
    sent = materialize(
        _with_payload_digest(source).select("payload_sha256", *POSITION_COLUMNS), "sent"
    )
    received = _with_payload_digest(local).selectExpr(
        "payload_sha256", "true AS arrived"
    )
    republished = _with_payload_digest(repaired).selectExpr(
        "payload_sha256", "false AS arrived"
    )
    statuses = union_all([sent, received, republished]).groupBy("payload_sha256")
    statuses = statuses.agg(
        count("msg_offset").alias("copies"), F.max("arrived").alias("arrived")
    )
    deliveries = materialize(lookup(sent, statuses, ["payload_sha256"]), "traced")
    offsets = deliveries.filter("arrived AND copies = 1").groupBy("msg_partition")
    offsets = broadcast_if_small(
        offsets.agg(F.max("msg_offset").alias("passed")), "progress"
    )
    lost = deliveries.join(offsets, "msg_partition").filter(
        "arrived IS NULL AND msg_offset < passed"
    )
    positions = lost.groupBy("payload_sha256").agg(
        F.min(struct(*POSITION_COLUMNS)).alias("first")
    )
    return (
        source.join(positions.select("first.*"), list(POSITION_COLUMNS))
        .select("msg_value")
        .distinct()
    )


def repair_relay(
    spark: SparkSession, source: Topic, local: Topic, target: Topic
) -> None:
    """Idempotently republish lost payloads to ``target``, which may be the local topic."""
    lost = find_lost_payloads(source.read(spark), local.read(spark), target.read(spark))
    lost, metrics = materialize_with_metrics(lost, "lost", payloads=count("*"))
    if metrics["payloads"]:
        publish(lost.withColumn("msg_key", lit(None).cast("binary")), target)


def relay_repair(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Republish each lost payload once and return the target topic's contents."""
    topic = topic or FolderTopic(scratch_folder(spark, "topic"))
    repair_relay(spark, external_topic(data_dir), local_topic(data_dir), topic)
    return topic.read(spark).selectExpr("CAST(msg_value AS string) AS payload")
