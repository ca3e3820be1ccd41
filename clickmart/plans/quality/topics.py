"""Data quality checks for the local topic: offset gaps, schema drift, type mismatches and lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    try_validate_utf8,
    unix_micros,
    when,
)

from clickmart.functions import payloads, times
from clickmart.functions.sums import sum_if
from clickmart.operators.events import decode_events
from clickmart.operators.joins import lookup
from clickmart.operators.quantiles import exact_percentiles
from clickmart.operators.timeline import RunningAggregate, with_running_aggregates
from clickmart.schemas import EVENT, POSITION_COLUMNS
from clickmart.session import materialize
from clickmart.sources.tables import read_table

LATENESS_THRESHOLD = 10 * times.MINUTE


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per partition, with the timestamps of the adjacent messages."""
    previous = RunningAggregate(
        F.max, struct("msg_offset", "msg_time"), inclusive=False
    )
    positions = messages.select(*POSITION_COLUMNS, "msg_time")
    with_previous = with_running_aggregates(
        positions, ["msg_partition"], ["msg_offset"], 2**16, previous=previous
    )
    return with_previous.filter("msg_offset - 1 > previous.msg_offset").selectExpr(
        "msg_partition",
        "previous.msg_offset + 1 AS first_lost",
        "msg_offset - 1 AS last_lost",
        "previous.msg_time AS time_before",
        "msg_time AS time_after",
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges missing from the local topic and their time bounds."""
    return find_offset_gaps(read_table(spark, data_dir, "view_messages"))


def count_daily_payload_fields(messages: DataFrame) -> DataFrame:
    """Count the valid JSON objects containing each top-level field, per day."""
    accepted = messages.filter(
        payloads.payload_outcome(col("msg_value")) == payloads.ACCEPTED
    )
    field_names = payloads.top_level_keys(col("msg_value").cast("string"))
    # Append a null sentinel per object to compute the daily object count in the same pass.
    field = explode(array_append(field_names, lit(None).cast("string"))).alias("field")
    counts = materialize(
        accepted.select(times.utc_date(col("msg_time")).alias("msg_date"), field)
        .groupBy("msg_date", "field")
        .agg(count("*").alias("messages")),
        "field-counts",
    )
    daily_totals = counts.filter(isnull("field")).selectExpr(
        "msg_date", "messages AS objects"
    )
    return lookup(counts.filter(isnotnull("field")), daily_totals, ["msg_date"]).select(
        "msg_date",
        "field",
        "messages",
        (col("messages") / col("objects")).alias("share"),
        col("field").isin(*EVENT).alias("in_schema"),
    )


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields received each day, flagging those missing from the schema."""
    return count_daily_payload_fields(read_table(spark, data_dir, "view_messages"))


def count_type_mismatches(messages: DataFrame) -> DataFrame:
    """Count values (``sent``) and parse failures (``lost``) per day and non-string field."""
    typed_fields = [name for name, data_type in EVENT.items() if data_type != "string"]
    payload = try_validate_utf8(col("msg_value").cast("string"))
    raw_values = payloads.parse_object(payload, dict.fromkeys(typed_fields, "string"))
    stack_args = ", ".join(
        f"'{name}', written.{name} IS NOT NULL, {name} IS NULL" for name in typed_fields
    )
    return (
        decode_events(messages, typed_fields, keep=["msg_time", "msg_value"])
        .withColumn("written", explode(raw_values))
        .selectExpr(
            "msg_time",
            f"stack({len(typed_fields)}, {stack_args}) AS (field, is_sent, is_lost)",
        )
        .filter("is_sent")
        .groupBy(times.utc_date(col("msg_time")).alias("msg_date"), "field")
        .agg(count("*").alias("sent"), count_if("is_lost").alias("lost"))
    )


def payload_type_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that decoding silently turns into nulls because they have the wrong type."""
    return count_type_mismatches(read_table(spark, data_dir, "view_messages"))


def compute_delivery_lag(messages: DataFrame) -> DataFrame:
    """Summarize the lag between event time and message time, per hour of ``msg_time``."""
    hour = times.window_start(col("msg_time"), times.HOUR).alias("hour_start")
    lag_micros = unix_micros("msg_time") - times.epoch_micros(col("time_stamp"))
    events = decode_events(messages, ["time_stamp"], keep=["msg_time"])
    lag_counts = materialize(
        events.groupBy(hour, lag_micros.alias("lag")).count(), "lags"
    )

    lag = col("lag")
    hourly_counts = lag_counts.groupBy("hour_start").agg(
        F.sum("count").alias("messages"),
        sum_if(lag.isNotNull(), "count").alias("timed"),
        sum_if(lag < 0, "count").alias("early"),
        sum_if(lag > LATENESS_THRESHOLD, "count").alias("late"),
    )
    percentile_names = {50: "p50_seconds", 95: "p95_seconds", 100: "max_seconds"}
    pivot_aggs = (
        F.max(when(col("percent") == percent, lag / times.SECOND)).alias(name)
        for percent, name in percentile_names.items()
    )
    percentiles = exact_percentiles(
        lag_counts, ["hour_start"], "lag", list(percentile_names)
    )
    return hourly_counts.join(
        percentiles.groupBy("hour_start").agg(*pivot_aggs), "hour_start", "left"
    )


def ingest_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the local topic's hourly ingestion lag with exact percentiles."""
    return compute_delivery_lag(read_table(spark, data_dir, "view_messages"))
