"""Store traffic reports by hour, country, calendar attributes and visitor local time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    grouping_id,
    rank,
    when,
)

from clickmart.functions.keys import is_known_member
from clickmart.functions.times import HOUR, parse_timestamp_ntz, window_start
from clickmart.operators.catalog import or_unknown
from clickmart.operators.events import timed
from clickmart.operators.joins import broadcast_if_small, lookup
from clickmart.session import scratch_folder
from clickmart.sources.tables import read_table, replace_table

STORE_HOUR_SCHEMA = {
    "store_id": "bigint",
    "hour_start": "timestamp",
    "store_name": "string",
    "views": "bigint",
    "devices": "bigint",
    "users": "bigint",
    "products": "bigint",
}


def _count_known_members(key: str) -> Column:
    return count_distinct(when(is_known_member(col(key)), col(key)))


def store_hours(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Count views and distinct known devices, users and products per store and hour."""
    hour = window_start(col("event_time"), HOUR).alias("hour_start")
    return (
        timed(facts)
        .groupBy("store_id", hour)
        .agg(
            count("*").alias("views"),
            _count_known_members("device_id").alias("devices"),
            _count_known_members("user_id").alias("users"),
            _count_known_members("product_id").alias("products"),
        )
        .join(stores, "store_id", "left")
        .select(*STORE_HOUR_SCHEMA)
    )


def store_hourly_views(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the hourly aggregation table. A rerun on the same ``work_dir`` replaces its rows."""
    work_dir = work_dir or scratch_folder(spark, "store-hours")
    facts = read_table(spark, data_dir, "wh_fact_view")
    hourly_counts = store_hours(facts, read_table(spark, data_dir, "store_catalog"))
    return replace_table(hourly_counts, work_dir, "store_hours")


def rank_by_country(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank countries, and stores within each country, by views. Ties share a rank.

    The window functions run on pre-aggregated rows (one per store or catalog country), never on
    the raw facts.
    """
    per_store = (
        facts.groupBy("store_id")
        .agg(count("*").alias("views"))
        .join(stores, "store_id", "left")
        .select("store_id", or_unknown("country"), "views")
    )
    per_country = (
        per_store.groupBy("country")
        .agg(F.sum("views").alias("country_views"))
        .withColumn("country_rank", rank().over(Window.orderBy(desc("country_views"))))
    )
    return per_store.join(per_country, "country").select(
        "store_id",
        "country",
        "views",
        "country_views",
        (col("views") / col("country_views")).alias("share"),
        rank()
        .over(Window.partitionBy("country").orderBy(desc("views")))
        .alias("store_rank"),
        "country_rank",
    )


def country_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by views, and stores within each country."""
    facts = read_table(spark, data_dir, "wh_fact_view")
    return rank_by_country(facts, read_table(spark, data_dir, "store_catalog"))


def build_calendar_cube(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Build a cube of views and distinct devices over month, weekend flag and store.

    ``level`` is the grouping ID, with a bit set for each rolled-up column: 4, 2 and 1 respectively.
    Facts are pre-aggregated to the finest grain before the cube expands them to eight grouping
    sets.
    """
    calendar = (
        dates.dropna(subset="date_id")
        .groupBy("date_id")
        .agg(
            F.max(col("year") * 100 + col("month")).alias("year_month"),
            F.max("is_weekend").alias("is_weekend"),
        )
    )
    cube_columns = ["year_month", "is_weekend", "store_id"]
    return (
        lookup(facts, broadcast_if_small(calendar, "calendar"), ["date_id"])
        .groupBy(*cube_columns, "device_id")
        .count()
        .cube(*cube_columns)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("count").alias("views"),
            count_distinct("device_id").alias("devices"),
        )
        .select("level", *cube_columns, "views", "devices")
    )


def calendar_store_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and devices by month, weekend flag and store, with all subtotals."""
    facts = read_table(spark, data_dir, "wh_fact_view")
    return build_calendar_cube(facts, read_table(spark, data_dir, "wh_dim_date"))


def count_events_by_local_hour(events: DataFrame) -> DataFrame:
    """Count events per store, local day of week (1 is Sunday) and local hour.

    The day and hour are null if ``local_time`` is missing or cannot be parsed.
    """
    counts = (
        events.select("store_id", parse_timestamp_ntz(col("local_time")).alias("clock"))
        .groupBy(
            "store_id",
            dayofweek("clock").alias("day_of_week"),
            F.hour("clock").alias("local_hour"),
        )
        .agg(count("*").alias("events"))
    )
    store_total = F.sum("events").over(Window.partitionBy("store_id"))
    return counts.withColumn("share", col("events") / store_total)


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's traffic by day of week and hour in the visitor's local time."""
    return count_events_by_local_hour(read_table(spark, data_dir, "raw_events"))
