"""Decode message payloads into events, and provide the event filters that many jobs share.

None of these transformations shuffle, and all support both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    timestamp_micros,
    to_json,
    try_validate_utf8,
)

from clickmart.functions import payloads, times
from clickmart.functions.text import is_non_empty
from clickmart.schemas import CURATED, EVENT, PRODUCT_VIEW


def decode_events(
    messages: DataFrame, fields: Sequence[str] = tuple(EVENT), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``msg_value`` into event ``fields``, passing through the columns in ``keep``.

    No rows are dropped. A field of the wrong type is null, and a payload that is not a UTF-8 JSON
    object yields null for every field.
    """
    text = try_validate_utf8(col("msg_value").cast("string"))
    event = payloads.parse_object(text, {name: EVENT[name] for name in fields})
    # The generator blocks predicate pushdown, which would re-parse the payload for each filter.
    return messages.select(*keep, inline(event)).selectExpr(*keep, *fields)


def normalize_events(events: DataFrame) -> DataFrame:
    """Replace ``_id``, ``time_stamp`` and ``option``, where present, with normalized columns.

    They become ``original_id``, the timestamp ``event_time`` and the string ``option_json``.
    """
    normalized_cols = {
        "_id": col("_id").alias("original_id"),
        "time_stamp": times.event_time(col("time_stamp")).alias("event_time"),
        "option": to_json("option", {"ignoreNullFields": "true"}).alias("option_json"),
    }
    present = [name for name in normalized_cols if name in events.columns]
    return events.select("*", *(normalized_cols[name] for name in present)).drop(
        *present
    )


def curate_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize raw events and select the ``keep`` columns followed by the 20 curated columns."""
    return normalize_events(events).selectExpr(*keep, *CURATED)


def curate_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode and curate messages, producing exactly one event per message."""
    return curate_events(decode_events(messages, keep=keep), keep)


def timed(df: DataFrame) -> DataFrame:
    """Keep events or facts with a valid timestamp; add ``event_time`` and ``at`` (epoch micros)."""
    epoch_millis = col("time_stamp")
    return (
        df.filter(times.is_valid_epoch_millis(epoch_millis))
        .withColumn("at", times.epoch_micros(epoch_millis))
        .withColumn("event_time", timestamp_micros("at"))
    )


def device_events(events: DataFrame) -> DataFrame:
    """Return events with a non-empty ``device_id`` and a valid timestamp."""
    return timed(events.filter(is_non_empty("device_id")))


def product_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return device events of the given types with a non-empty ``product_id``."""
    return device_events(
        events.filter(col("collection").isin(*event_types) & is_non_empty("product_id"))
    )


def product_views(events: DataFrame) -> DataFrame:
    """Return product views with a non-empty ``product_id``; timestamp and device are optional."""
    return events.filter(
        (col("collection") == PRODUCT_VIEW) & is_non_empty("product_id")
    )
