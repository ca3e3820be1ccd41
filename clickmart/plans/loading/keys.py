"""Mappings from raw IDs to warehouse surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from clickmart.functions.keys import wide_key
from clickmart.operators.events import curate_events
from clickmart.operators.star import (
    KEY_SOURCES,
    MEMBER_ATTRIBUTES,
    id_keys,
    key_events,
    count_facts_per_key,
)
from clickmart.sources.tables import read_table


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw product, store, user and device ID to its surrogate key."""
    key_mapping = id_keys(
        read_table(spark, data_dir, "raw_events"), list(KEY_SOURCES.values())
    )
    return key_mapping.select("field", "raw_id", "key_value")


def wide_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the migration mapping from each ID's 32-bit key to its 64-bit key."""
    key_mapping = id_keys(
        read_table(spark, data_dir, "raw_events"), ["_id", *KEY_SOURCES.values()]
    )
    return key_mapping.filter(isnotnull("raw_id")).select(
        "field",
        "raw_id",
        col("key_value").alias("old_key"),
        wide_key(col("field"), col("raw_id")).alias("wide_key"),
    )


def key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per dimension key, excluding null IDs so they do not collide with ID 42."""
    keyed_events = key_events(
        curate_events(read_table(spark, data_dir, "raw_events")), keep_null_ids=True
    )
    key_counts = count_facts_per_key(keyed_events, list(MEMBER_ATTRIBUTES)).filter(
        isnotnull("key_value")
    )
    return key_counts.withColumnRenamed("facts", "events")
