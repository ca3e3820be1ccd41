"""Audits of stored data: star schema integrity, key collisions and field completeness."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
)

from clickmart.functions.sums import sum_if
from clickmart.operators.joins import union_all
from clickmart.operators.star import (
    KEY_SOURCES,
    dimension_keys,
    id_keys,
    count_facts_per_key,
)
from clickmart.schemas import DIMENSION_KEYS, EVENT, FACT_TABLE, STAR
from clickmart.sources.tables import read_table


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate keys, unused keys and orphan facts for each dimension.

    Both sides are unioned and counted per key instead of joined, so duplicates cause no fan-out.
    """
    spark = tables[FACT_TABLE].sparkSession
    # One placeholder row per dimension keeps empty tables in the report.
    placeholders = spark.range(1).select(
        explode(lit(list(DIMENSION_KEYS))).alias("dimension")
    )
    members = dimension_keys(tables).withColumn("stored", lit(1))
    key_counts = (
        union_all([members, count_facts_per_key(tables[FACT_TABLE]), placeholders])
        .fillna(0, ["stored", "facts"])
        .groupBy("dimension", "key_value")
        .agg(F.sum("stored").alias("stored"), F.sum("facts").alias("facts"))
    )
    dim_count = col("stored")
    fact_count = col("facts")
    has_key = isnotnull("key_value")
    is_orphan = has_key & (dim_count == 0)
    return key_counts.groupBy("dimension").agg(
        F.sum(dim_count).alias("dimension_rows"),
        count_if(has_key & (dim_count > 0)).alias("distinct_keys"),
        count_if(has_key & (dim_count > 1)).alias("repeated_keys"),
        count_if(has_key & (fact_count == 0)).alias("unused_keys"),
        sum_if(~has_key, "facts").alias("null_key_facts"),
        sum_if(is_orphan, "facts").alias("orphan_facts"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse for duplicate dimension keys, unused members and orphan facts."""
    return check_referential_integrity(
        {name: read_table(spark, data_dir, f"wh_{name}") for name in STAR}
    )


def find_key_collisions(events: DataFrame) -> DataFrame:
    """Find keys shared by multiple raw IDs of a field. Null counts as an ID, except in ``_id``."""
    key_mappings = id_keys(events, ["_id", *KEY_SOURCES.values()])
    return (
        key_mappings.filter("field != '_id' OR raw_id IS NOT NULL")
        .groupBy("field", "key_value")
        .agg(
            count("*").alias("raw_ids"),
            F.sum("events").alias("events"),
            F.min("raw_id").alias("least_raw_id"),
            F.max("raw_id").alias("greatest_raw_id"),
            bool_or(isnull("raw_id")).alias("has_null"),
        )
        .filter("raw_ids > 1")
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that map to multiple IDs because of lenient parsing or hash collisions."""
    return find_key_collisions(read_table(spark, data_dir, "raw_events"))


def profile_text_fields(events: DataFrame, by: str) -> DataFrame:
    """Return each string field's null, empty and distinct counts and max length, per ``by``."""
    string_fields = [name for name, data_type in EVENT.items() if data_type == "string"]
    value_counts = (
        events.withColumn("_group", col(by))
        .unpivot("_group", string_fields, "field", "value")
        .groupBy(col("_group").alias(by), "field", "value")
        .count()
    )
    value = col("value")
    return value_counts.groupBy(by, "field").agg(
        F.sum("count").alias("events"),
        sum_if(value.isNull(), "count").alias("null_values"),
        sum_if(value == "", "count").alias("empty_values"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each string field, per tracker version."""
    return profile_text_fields(
        read_table(spark, data_dir, "raw_events"), by="api_version"
    )
