"""Remove duplicate events and facts caused by retries and redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from clickmart.functions.text import empty_as_null, is_non_empty
from clickmart.functions.times import event_time
from clickmart.operators.ranking import nulls_last
from clickmart.schemas import EVENT
from clickmart.session import materialize, scratch_folder
from clickmart.sources.tables import read_table, write_table


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest record per event ID, adding ``event_time`` and the number of ``copies``.

    Events without an ID cannot be deduplicated, so they are all retained and bypass the shuffle.
    """
    events = events.withColumn("event_time", event_time(col("time_stamp")))
    sort_keys = nulls_last("event_time", "id", "device_id", "product_id")
    content = struct(*(name for name in events.columns if name != "_id")).alias(
        "content"
    )
    deduplicated = (
        events.filter(is_non_empty("_id"))
        .groupBy("_id")
        .agg(
            F.min(struct(*sort_keys, content)).alias("first"),
            count("*").alias("copies"),
        )
        .select("_id", "first.content.*", "copies")
    )
    events_without_id = events.filter(empty_as_null("_id").isNull()).withColumn(
        "copies", lit(1)
    )
    return deduplicated.unionByName(events_without_id).select(
        *EVENT, "event_time", "copies"
    )


def redelivery_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the archive without redelivery and retry duplicates, and list the retained events."""
    deduplicated = deduplicate_events(read_table(spark, data_dir, "raw_events"))
    stored = write_table(
        deduplicated, work_dir or scratch_folder(spark, "archive"), "raw_events"
    )
    return stored.selectExpr(
        "_id AS original_id", "event_time", "id", "device_id", "product_id", "copies"
    )


def fact_replay_cleanup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table without duplicates, and report each row's original count.

    Rows are compared on all columns because different events can share a ``view_id``.
    """
    facts = read_table(spark, data_dir, "wh_fact_view")
    row_counts = facts.groupBy(*facts.columns).agg(count("*").alias("copies"))
    row_counts = materialize(row_counts, "fact-copies")
    work_dir = work_dir or scratch_folder(spark, "facts")
    write_table(
        row_counts.drop("copies"), work_dir, "wh_fact_view", partition_by="date_id"
    )
    return row_counts
