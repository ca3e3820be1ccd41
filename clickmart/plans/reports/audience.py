"""Audience reports: browser usage, active devices and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from clickmart.functions.agents import browser_family, operating_system
from clickmart.functions.sums import sum_if
from clickmart.functions.times import utc_date, utc_hour, week_start
from clickmart.operators.events import device_events, timed
from clickmart.sources.tables import read_table

ACTIVITY_SPANS = (1, 7, 28)


def aggregate_browser_usage(facts: DataFrame, devices: DataFrame) -> DataFrame:
    """Count views and devices per hour of day, browser and operating system.

    Facts are pre-aggregated by device and hour, which limits join skew to 24 rows per device.
    User agents are classified once per device instead of once per view.
    """
    user_agent = F.max("user_agent")
    unknown = lit("Unknown")
    device_labels = devices.groupBy("device_id").agg(
        browser_family(user_agent).alias("browser"),
        operating_system(user_agent).alias("os"),
    )
    counts = (
        timed(facts)
        .groupBy("device_id", utc_hour(col("event_time")).alias("hour_of_day"))
        .count()
        .join(device_labels, "device_id", "left")
        .groupBy(
            "hour_of_day", *(coalesce(c, unknown).alias(c) for c in ("browser", "os"))
        )
        .agg(F.sum("count").alias("views"), count("*").alias("devices"))
    )
    hour_total = F.sum("views").over(Window.partitionBy("hour_of_day"))
    return counts.withColumn("share", col("views") / hour_total)


def browser_os_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by hour of day, browser and operating system using the device dimension."""
    facts = read_table(spark, data_dir, "wh_fact_view")
    return aggregate_browser_usage(facts, read_table(spark, data_dir, "wh_dim_device"))


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for device cohorts defined by first-seen week."""
    week = week_start(utc_date(col("event_time"))).alias("week")
    week_number = (datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    # Every device in a cohort is active in week 0, so the maximum count is the cohort size.
    cohort_size = F.max("active_devices").over(Window.partitionBy("cohort_week"))
    return (
        device_events(events)
        .select("device_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("device_id")))
        .groupBy("cohort_week", week_number)
        .agg(count("*").alias("active_devices"))
        .withColumn("cohort_devices", cohort_size)
        .withColumn("retention", col("active_devices") / col("cohort_devices"))
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for weekly device cohorts."""
    return compute_weekly_retention(read_table(spark, data_dir, "raw_events"))


def count_rolling_active_devices(events: DataFrame) -> DataFrame:
    """Count exact distinct devices over the trailing 1, 7 and 28 days for each day with events.

    Each device is counted by its latest visit on or before the reporting date. Visits are
    pre-aggregated by date and by the number of days they remain the latest. Only these aggregates
    are exploded across subsequent days, so device-level rows are never replicated.
    """
    max_span = max(ACTIVITY_SPANS)
    device_window = Window.partitionBy("device_id").orderBy("visit")
    days_as_latest = least(
        datediff(lead("visit").over(device_window), "visit"), lit(max_span)
    )
    visit_counts = (
        device_events(events)
        .select("device_id", utc_date(col("event_time")).alias("visit"))
        .distinct()
        .withColumns(
            {
                "days": days_as_latest,
                "is_first": lag("visit").over(device_window).isNull(),
            }
        )
        .groupBy("visit", "days", "is_first")
        .count()
    )
    age = col("age")
    return (
        visit_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("visit", age).alias("event_date"))
        .agg(
            *(
                sum_if(age < span, "count").alias(f"devices_{span}d")
                for span in ACTIVITY_SPANS
            ),
            sum_if((age == 0) & col("is_first"), "count").alias("new_devices"),
        )
        .filter("devices_1d > 0")
        .withColumn("stickiness", col("devices_1d") / col(f"devices_{max_span}d"))
    )


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new devices and rolling 1-, 7- and 28-day active devices for each day."""
    return count_rolling_active_devices(read_table(spark, data_dir, "raw_events"))
