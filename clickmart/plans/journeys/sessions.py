"""Session summaries for the raw event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from clickmart.functions.text import empty_as_null
from clickmart.operators.events import device_events
from clickmart.operators.sessions import (
    TIME_BUCKET_KEYS,
    merge_sessions,
    number_sessions,
    with_time_bucket,
)
from clickmart.schemas import PURCHASE
from clickmart.session import materialize
from clickmart.sources.tables import read_table


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's start, end, event count, distinct product count and purchase flag."""
    product_buckets = materialize(
        with_time_bucket(device_events(events))
        .groupBy(*TIME_BUCKET_KEYS, empty_as_null("product_id").alias("product_id"))
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count("*").alias("events"),
            count_if(col("collection") == PURCHASE).alias("purchases"),
        ),
        "session-pieces",
    )
    time_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    session_numbers = number_sessions(
        product_buckets.groupBy(TIME_BUCKET_KEYS).agg(*time_bounds)
    ).drop("first_at", "last_at")
    return merge_sessions(
        product_buckets.join(session_numbers, TIME_BUCKET_KEYS),
        F.sum("events").alias("events"),
        count_distinct("product_id").alias("products"),
        (F.sum("purchases") > 0).alias("purchased"),
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events using a 30-minute inactivity timeout."""
    return summarize_sessions(read_table(spark, data_dir, "raw_events"))
