"""Merchandise reports: product views, search terms, option selections and revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unix_date,
    unix_micros,
    zeroifnull,
)

from clickmart.functions.keys import is_known_member
from clickmart.functions.sums import sum_if
from clickmart.functions.text import empty_as_null, is_non_empty, normalize_label
from clickmart.functions.times import utc_date
from clickmart.functions.urls import search_parameter, decode_search_term
from clickmart.operators.catalog import or_unknown
from clickmart.operators.events import timed
from clickmart.operators.joins import union_all
from clickmart.operators.ranking import top_per_group, with_share
from clickmart.operators.timeline import RunningAggregate, with_running_aggregates
from clickmart.schemas import PURCHASE, SEARCH
from clickmart.session import materialize
from clickmart.sources.tables import read_table


def rank_top_products(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most viewed known products, with device counts and share of daily views."""
    views = facts.filter(isnotnull("date_id") & is_known_member(col("product_id")))
    counts = views.groupBy("date_id", "product_id").agg(
        count("*").alias("views"), count_distinct("device_id").alias("devices")
    )
    counts = materialize(counts, "daily-products")
    top_products = top_per_group(
        counts, ["date_id"], [desc("views"), "product_id"], top_n
    )
    totals = counts.groupBy("date_id").agg(F.sum("views").alias("total"))
    return top_products.join(totals, "date_id").selectExpr(
        "date_id",
        "position",
        "product_id",
        "views",
        "devices",
        "views / total AS share",
    )


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most viewed products."""
    return rank_top_products(read_table(spark, data_dir, "wh_fact_view"))


def compute_weekly_trend(facts: DataFrame) -> DataFrame:
    """Compute daily views, rolling 7-day views and week-over-week growth per known product."""
    daily_views = (
        timed(facts.filter(is_known_member(col("product_id"))))
        .groupBy("product_id", utc_date(col("event_time")).alias("view_date"))
        .agg(count("*").alias("views"))
    )
    product_window = Window.partitionBy("product_id").orderBy(unix_date("view_date"))
    rolling_sums = {
        "views_7d": F.sum("views").over(product_window.rangeBetween(-6, 0)),
        "previous_7d": zeroifnull(
            F.sum("views").over(product_window.rangeBetween(-13, -7))
        ),
    }
    growth = try_divide(col("views_7d") - col("previous_7d"), "previous_7d")
    return daily_views.withColumns(rolling_sums).withColumn("growth", growth)


def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily views, rolling 7-day views and week-over-week growth."""
    return compute_weekly_trend(read_table(spark, data_dir, "wh_fact_view"))


def count_option_selections(events: DataFrame) -> DataFrame:
    """Count events and purchases per product, option and value, deduplicating within each event."""

    def normalize_option(option: Column) -> Column:
        labels = ("option_label", "value_label")
        return struct(
            *(normalize_label(option[label]).alias(label) for label in labels)
        )

    distinct_options = array_distinct(transform("option", normalize_option))
    counts = (
        events.filter(is_non_empty("product_id"))
        .select("product_id", "collection", inline(distinct_options))
        .dropna(subset=["option_label", "value_label"])
        .groupBy("product_id", "option_label", "value_label")
        .agg(
            count("*").alias("events"),
            count_if(col("collection") == PURCHASE).alias("purchases"),
        )
    )
    return with_share(counts, ["product_id", "option_label"], "events", "share")


def option_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each product's option values are selected and purchased."""
    return count_option_selections(read_table(spark, data_dir, "raw_events"))


def count_search_terms(events: DataFrame) -> DataFrame:
    """Count searches and distinct devices per term, excluding terms that cannot be decoded."""
    encoded_term = search_parameter(col("current_url")).alias("encoded")
    return (
        events.filter(col("collection") == SEARCH)
        .select(encoded_term, empty_as_null("device_id").alias("device_id"))
        .groupBy(decode_search_term(col("encoded")).alias("term"))
        .agg(count("*").alias("searches"), count_distinct("device_id").alias("devices"))
        .dropna(subset="term")
    )


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract search terms from page URLs and count them."""
    return count_search_terms(read_table(spark, data_dir, "raw_events"))


def compute_category_revenue(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate purchases and revenue per day and category, using the catalog as of purchase time.

    The as-of join is implemented as a union and a running aggregate per product. This avoids the
    fan-out of joining a high-volume product's purchases to all of its revisions.
    """
    purchases = timed(events.filter(col("collection") == PURCHASE))
    revisions = catalog.select(
        "product_id",
        unix_micros("updated_at").alias("at"),
        struct("updated_at", "list_price", "category").alias("revision"),
    )
    timeline = (
        union_all([purchases.selectExpr("product_id", "at", "1 AS units"), revisions])
        .groupBy("product_id", "at")
        .agg(F.sum("units").alias("units"), F.max("revision").alias("revision"))
    )
    units, price = col("units"), col("list_price")
    return (
        with_running_aggregates(
            timeline, ["product_id"], revision=RunningAggregate(F.max, col("revision"))
        )
        .filter(units.isNotNull())
        .select("at", units, "revision.*")
        .groupBy(
            utc_date(timestamp_micros("at")).alias("event_date"), or_unknown("category")
        )
        .agg(
            F.sum(units).alias("purchases"),
            sum_if(price.isNotNull(), "units").alias("priced"),
            zeroifnull(F.sum(units * price)).cast("decimal(20,2)").alias("revenue"),
        )
    )


def category_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per category using the list price in effect at purchase time."""
    events = read_table(spark, data_dir, "raw_events")
    return compute_category_revenue(
        events, read_table(spark, data_dir, "product_catalog")
    )
