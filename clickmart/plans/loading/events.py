"""Jobs that validate, decode, flatten and enrich events. Each is one scan without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek

from clickmart.functions import times
from clickmart.functions.agents import browser_family
from clickmart.functions.clients import client_family
from clickmart.functions.keys import day_key
from clickmart.functions.payloads import payload_outcome
from clickmart.operators.events import curate_events, decode_events, normalize_events
from clickmart.operators.star import with_date_attributes
from clickmart.schemas import POSITION_COLUMNS
from clickmart.sources.tables import read_table


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON payload from the external topic and report the reason for any failure."""
    messages = read_table(spark, data_dir, "source_messages")
    return messages.select(
        *POSITION_COLUMNS, payload_outcome(col("msg_value")).alias("outcome")
    )


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message from the local topic into the 21 event fields, without dropping rows."""
    return decode_events(
        read_table(spark, data_dir, "view_messages"), keep=POSITION_COLUMNS
    )


def event_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw events, preserving all fields including the transmission ``id``."""
    return normalize_events(read_table(spark, data_dir, "raw_events"))


def event_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform raw events into the curated schema: 20 flat columns with a typed timestamp."""
    return curate_events(read_table(spark, data_dir, "raw_events"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive all of the warehouse's date and time attributes for each event."""
    events = event_curate(spark, data_dir).select("original_id", "event_time")
    return with_date_attributes(events).withColumns(
        {
            "day_of_week": dayofweek("full_date"),
            "date_id": day_key(col("full_date")),
            "time_stamp": times.whole_second_millis(col("event_time")),
        }
    )


def time_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair non-millisecond epoch timestamps by inferring the unit from their magnitude."""
    raw_timestamp = col("time_stamp")
    return read_table(spark, data_dir, "raw_events").select(
        col("_id").alias("original_id"),
        times.infer_epoch_unit(raw_timestamp).alias("time_unit"),
        times.time_in_guessed_unit(raw_timestamp).alias("repaired_time"),
    )


def _with_browser(
    events: DataFrame, classifier: Callable[[Column], Column]
) -> DataFrame:
    return events.select(
        "original_id", "user_agent", classifier(col("user_agent")).alias("browser")
    )


def browser_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with one of the major browser families."""
    return _with_browser(event_curate(spark, data_dir), browser_family)


def browser_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with its specific client, including bots and in-app browsers."""
    return _with_browser(event_curate(spark, data_dir), client_family)
