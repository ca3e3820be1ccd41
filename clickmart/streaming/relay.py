"""The relay job, which replicates the tracker's topic from an external cluster to the local one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
)
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.payloads import encoding_error
from clickmart.schemas import ENVELOPE, POSITION_COLUMNS
from clickmart.session import cached, scratch_folder
from clickmart.sources.folders import AppendTable
from clickmart.sources.topics import Topic, external_topic, local_topic
from clickmart.streaming.runner import Run, start_batches


def reject_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a dead-letter table with each rejected message's full envelope and ``reason``."""
    return AppendTable(spark, path, {**ENVELOPE, "reason": "string"})


def start_relay(
    spark: SparkSession, source: Topic, target: Topic, rejects: AppendTable, run: Run
) -> StreamingQuery:
    """Forward every UTF-8 value byte for byte, without its key and headers.

    Null and non-UTF-8 values go to ``rejects`` without failing the query. There is no shuffle, and
    the source is read once for both outputs. Rejects are written first, so that a failure in that
    write does not cause a duplicate batch on a Kafka target.
    """

    def relay_batch(messages: DataFrame, batch_id: str) -> None:
        with cached(messages):
            rejects.append(messages.filter(isnotnull("reason")), batch_id)
            forwarded = messages.filter(isnull("reason"))
            target.write(
                forwarded.withColumn("msg_key", lit(None).cast("binary")), batch_id
            )

    classified = source.read_stream(spark).withColumn(
        "reason", encoding_error(col("msg_value"))
    )
    return start_batches(classified, relay_batch, run)


def summarize_relay_progress(forwarded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return forwarded and rejected totals and the next offset for each source partition."""
    processed = forwarded.select(
        *POSITION_COLUMNS, octet_length("msg_value").alias("size")
    ).unionByName(rejected.select(*POSITION_COLUMNS), allowMissingColumns=True)
    return processed.groupBy("msg_partition").agg(
        count("size").alias("forwarded"),
        count_if(isnull("size")).alias("rejected"),
        coalesce(F.sum("size"), lit(0)).alias("forwarded_bytes"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )


def relay_into(spark: SparkSession, data_dir: str, work_dir: str) -> Topic:
    """Relay the entire external topic in ``data_dir`` to a local topic in ``work_dir``."""
    target = local_topic(work_dir)
    target.table(spark).create()
    rejects = reject_table(spark, f"{work_dir}/rejects")
    query = start_relay(
        spark, external_topic(data_dir), target, rejects, Run.once(work_dir)
    )
    query.awaitTermination()
    return target


def topic_relay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Relay the external topic and return the contents of the local topic."""
    target = relay_into(spark, data_dir, work_dir or scratch_folder(spark, "relay"))
    return target.read(spark).selectExpr(
        "topic", "msg_key", "CAST(msg_value AS string) AS payload"
    )
