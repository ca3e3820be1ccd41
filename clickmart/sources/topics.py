"""Message topics backed by Kafka or by Parquet files with the same envelope schema.

Jobs depend only on the ``Topic`` interface, so the same code runs on a live cluster or an export.
"""

import logging
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from clickmart.schemas import ENVELOPE, to_ddl
from clickmart.settings import KafkaSettings, masked
from clickmart.sources.folders import AppendTable
from clickmart.sources.tables import table_path

log = logging.getLogger(__name__)

# The default names of the tracker's topic and of the local copy that the loader reads.
SOURCE_TOPIC = "product_view"
LOCAL_TOPIC = "data-output-topic"

# Approximate per-core batch size limits, so that each batch of a backlog fits in the cache.
_MESSAGES_PER_CORE = 1_000_000
_FILE_BYTES_PER_CORE = 128 * 2**20

KAFKA_FORMAT = "kafka"

# Maps each envelope column to its name in the Kafka connector.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_time": "timestamp",
    "msg_time_type": "timestampType",
    "msg_key": "key",
    "msg_value": "value",
}

# Consumer defaults: skip messages from aborted transactions.
_CONSUMER_DEFAULTS = {"kafka.isolation.level": "read_committed"}

# Producer defaults: require acks from all in-sync replicas and make retries idempotent.
_PRODUCER_DEFAULTS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "snappy",
}


class Topic(Protocol):
    """A message log with the ``schemas.ENVELOPE`` schema."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, skipping lost offsets."""

    def in_offset_order(self) -> "Topic":
        """Return this topic configured to stream each partition in offset order across batches."""

    def write(self, messages: DataFrame, batch: str) -> None:
        """Append rows with ``msg_key`` and ``msg_value`` columns, raising on failure."""


def _to_envelope(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to the envelope schema."""
    return records.selectExpr(
        *(
            f"CAST(`{_KAFKA_COLUMNS[col]}` AS {dtype}) AS {col}"
            for col, dtype in ENVELOPE.items()
        )
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Writes are at-least-once: a batch that is retried after a failure is sent again.
    """

    name: str
    cluster: KafkaSettings
    max_messages_per_batch: int | None = None

    def reader_options(self) -> dict[str, str]:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options | _CONSUMER_DEFAULTS | self.cluster.options()

    def writer_options(self) -> dict[str, str]:
        return {"topic": self.name} | _PRODUCER_DEFAULTS | self.cluster.options()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.readStream)

    def in_offset_order(self) -> "KafkaTopic":
        return self

    def write(self, messages: DataFrame, batch: str) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format(KAFKA_FORMAT).options(**self.writer_options()).mode(
            "append"
        ).save()

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        # Split large Kafka partitions into offset ranges so that several tasks can read them.
        cores = spark.sparkContext.defaultParallelism
        sizing = {
            "minPartitions": cores,
            "maxOffsetsPerTrigger": cores * _MESSAGES_PER_CORE,
        }
        options = {
            name: str(value) for name, value in sizing.items()
        } | self.reader_options()
        log.info("Reading Kafka with %s", masked(options))
        return _to_envelope(reader.format(KAFKA_FORMAT).options(**options).load())


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. Writes are idempotent per batch.

    Streams read files in write order, which may differ from offset order.
    With ``whole_backlog``, all pending files are read in a single batch.
    """

    path: str
    name: str = LOCAL_TOPIC
    max_files_per_batch: int | None = None
    whole_backlog: bool = False

    def table(self, spark: SparkSession) -> AppendTable:
        """Return the underlying table, which supports reading individual batches."""
        return AppendTable(spark, self.path, ENVELOPE)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table(spark).read()

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(ENVELOPE)).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        elif not self.whole_backlog:
            cores = spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * _FILE_BYTES_PER_CORE)
        return reader.parquet(self.path)

    def in_offset_order(self) -> "FolderTopic":
        return replace(self, max_files_per_batch=None, whole_backlog=True)

    def write(self, messages: DataFrame, batch: str) -> None:
        """Append messages, preserving any partition, offset and timestamp from a source topic."""
        table = self.table(messages.sparkSession)
        if "msg_offset" not in messages.columns:
            messages = _assign_offsets(messages, table.read())
        records = messages.withColumns(
            {"topic": lit(self.name), "msg_time_type": lit(0)}
        )
        table.append(records, batch)


def _assign_offsets(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign timestamps and offsets. Each task appends to the topic partition matching its ID."""
    offsets = existing.groupBy("msg_partition").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )
    partition_id = spark_partition_id().cast("long")
    # Spark documents this ID as the partition ID shifted left by 33 bits, plus the row index.
    row_index = monotonically_increasing_id() - shiftleft(partition_id, 33)
    return (
        records.withColumns(
            {
                "msg_partition": partition_id,
                "row": row_index,
                "msg_time": current_timestamp(),
            }
        )
        .join(offsets, "msg_partition", "left")
        .withColumn("msg_offset", coalesce("next_offset", lit(0)) + F.col("row"))
    )


def external_topic(data_dir: str) -> FolderTopic:
    """Return the export of the tracker's topic in ``data_dir``."""
    return FolderTopic(table_path(data_dir, "source_messages"), SOURCE_TOPIC)


def local_topic(data_dir: str) -> FolderTopic:
    """Return the relayed copy of the tracker's topic in ``data_dir``."""
    return FolderTopic(table_path(data_dir, "view_messages"), LOCAL_TOPIC)
