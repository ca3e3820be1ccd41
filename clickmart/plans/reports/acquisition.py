"""Traffic acquisition reports: referrers and UTM campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, isnotnull

from clickmart.functions.text import empty_as_null, is_non_empty, normalize_label
from clickmart.functions.times import utc_date
from clickmart.functions.urls import normalize_host, url_host
from clickmart.operators.events import device_events, timed
from clickmart.operators.joins import lookup
from clickmart.operators.ranking import top_per_group
from clickmart.sources.tables import read_table


def rank_top_referrers(
    facts: DataFrame, stores: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each day's top referrer hosts by views, excluding the stores' own hosts."""
    internal_hosts = stores.select(normalize_host(col("host")).alias("host"))
    counts = (
        facts.filter(isnotnull("date_id") & is_non_empty("referrer_url"))
        .groupBy("date_id", normalize_host(url_host(col("referrer_url"))).alias("host"))
        .agg(count("*").alias("views"), count_distinct("device_id").alias("devices"))
        .filter(is_non_empty("host"))
        .join(internal_hosts, "host", "left_anti")
    )
    top_referrers = top_per_group(counts, ["date_id"], [desc("views"), "host"], top_n)
    return top_referrers.select("date_id", "position", "host", "views", "devices")


def top_referrers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top five external referrers by views."""
    facts = read_table(spark, data_dir, "wh_fact_view")
    return rank_top_referrers(facts, read_table(spark, data_dir, "store_catalog"))


def count_campaign_landings(events: DataFrame) -> DataFrame:
    """Count landings per day and campaign. A device is new if a landing is its earliest event."""
    group_keys = ["event_date", "utm_source", "utm_medium"]
    per_device = (
        timed(events.filter("trim(utm_source) != '' OR trim(utm_medium) != ''"))
        .groupBy(
            utc_date(col("event_time")).alias("event_date"),
            normalize_label("utm_source").alias("utm_source"),
            normalize_label("utm_medium").alias("utm_medium"),
            empty_as_null("device_id").alias("device_id"),
        )
        .agg(count("*").alias("landings"), F.min("at").alias("landed_at"))
    )
    first_seen = (
        device_events(events).groupBy("device_id").agg(F.min("at").alias("debut_at"))
    )
    return (
        lookup(per_device, first_seen, ["device_id"])
        .groupBy(group_keys)
        .agg(
            F.sum("landings").alias("landings"),
            count("device_id").alias("devices"),
            count_if(col("landed_at") == col("debut_at")).alias("new_devices"),
        )
    )


def campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's daily landings, devices and newly acquired devices."""
    return count_campaign_landings(read_table(spark, data_dir, "raw_events"))
