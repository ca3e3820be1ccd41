"""Sessionization: a device's session ends after more than 30 minutes of inactivity.

Events in the same 30-minute tumbling window always share a session, so they are pre-aggregated
into one time bucket (``piece``). Only buckets are sorted per device, and a device has at most 48
per day regardless of its event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, when

from clickmart.functions.times import MINUTE, floor_to

SESSION_GAP = 30 * MINUTE

TIME_BUCKET_KEYS = ["device_id", "piece"]
SESSION_KEYS = ["device_id", "session_number"]


def with_time_bucket(events: DataFrame) -> DataFrame:
    """Add ``piece``, the 30-minute time bucket containing each event's ``at``."""
    return events.withColumn("piece", floor_to(col("at"), SESSION_GAP))


def session_pieces(events: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``first_at``, ``last_at`` and ``measures`` per device and time bucket."""
    time_bounds = (F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    return (
        with_time_bucket(events).groupBy(TIME_BUCKET_KEYS).agg(*time_bounds, *measures)
    )


def number_sessions(intervals: DataFrame) -> DataFrame:
    """Add a 1-based ``session_number`` to each device's activity intervals, which may overlap."""
    device_window = Window.partitionBy("device_id").orderBy("first_at")
    active_until = F.max("last_at").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(col("first_at") - active_until <= SESSION_GAP, 0).otherwise(1)
    session_number = F.sum("_opens").over(device_window).cast("int")
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn("session_number", session_number)
        .drop("_opens")
    )


def merge_sessions(sessionized: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``session_start``, ``session_end`` and ``measures`` per session."""
    return sessionized.groupBy(SESSION_KEYS).agg(
        timestamp_micros(F.min("first_at")).alias("session_start"),
        timestamp_micros(F.max("last_at")).alias("session_end"),
        *measures,
    )
