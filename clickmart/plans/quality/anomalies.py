"""Traffic anomaly detection: device bursts, hourly spikes and heavy-hitter IP addresses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    timestamp_micros,
    zeroifnull,
)

from clickmart.functions.text import is_non_empty
from clickmart.functions.times import HOUR, MINUTE, floor_to
from clickmart.operators.events import device_events, timed
from clickmart.operators.timeline import with_bounded_window
from clickmart.sources.tables import read_table


def detect_device_bursts(
    events: DataFrame, min_load: int = 10, duration: int = MINUTE
) -> DataFrame:
    """Find devices with at least ``min_load`` distinct event times in a window of ``duration``."""

    def rolling_count(window: WindowSpec) -> dict[str, Column]:
        # Two cumulative counts take linear time; Spark would recompute a sliding frame per row.
        cumulative_count, expired_count = (
            count("*").over(window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -duration)
        )
        return {"load": cumulative_count - expired_count}

    event_times = device_events(events).select("device_id", "at").distinct()
    peak = F.max(struct("load", (-col("at")).alias("earliness")))
    return (
        with_bounded_window(event_times, ["device_id"], rolling_count, reach=duration)
        .groupBy("device_id")
        .agg(
            peak["load"].alias("peak_load"),
            timestamp_micros(-peak["earliness"]).alias("peak_time"),
            count_if(col("load") >= min_load).alias("burst_times"),
            count("*").alias("event_times"),
        )
        .filter(col("peak_load") >= min_load)
    )


def bot_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send ten or more events in a minute, so that reports can exclude them."""
    return detect_device_bursts(read_table(spark, data_dir, "raw_events"))


def detect_hourly_spikes(
    facts: DataFrame,
    baseline_hours: int = 168,
    z_threshold: int = 4,
    min_views: int = 10,
) -> DataFrame:
    """Compare each store's hourly views to a trailing baseline, counting missing hours as zero."""
    hourly_views = (
        timed(facts)
        .groupBy("store_id", floor_to(col("at"), HOUR).alias("hour"))
        .agg(count("*").alias("views"))
    )
    window = (
        Window.partitionBy("store_id")
        .orderBy("hour")
        .rangeBetween(-baseline_hours * HOUR, -1)
    )
    views = col("views").cast("double")
    rolling_sums = hourly_views.withColumns(
        {
            "total": zeroifnull(F.sum(views).over(window)),
            "squares": zeroifnull(F.sum(views * views).over(window)),
        }
    )
    # Scaling by baseline_hours keeps the comparison in whole numbers, so ties are exact.
    total = col("total")
    scaled_variance = greatest(
        baseline_hours * col("squares") - total * total, lit(0.0)
    )
    exceeds_threshold = baseline_hours * views - total > z_threshold * sqrt(
        scaled_variance
    )
    return rolling_sums.select(
        "store_id",
        timestamp_micros("hour").alias("hour_start"),
        "views",
        (total / baseline_hours).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_hours).alias("baseline_stddev"),
        (exceeds_threshold & (views >= min_views)).alias("is_spike"),
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a store's traffic is far above its trailing one-week baseline."""
    return detect_hourly_spikes(read_table(spark, data_dir, "wh_fact_view"))


def find_heavy_hitter_ips(events: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Find IPs that account for at least ``1 / share_denominator`` of all events with an IP.

    Despite the column name, counts are exact. Partial aggregation already reduces a hot key to one
    row per task, whereas frequency sketches would all have to be merged in a single task.
    """
    counts = (
        events.filter(is_non_empty("ip"))
        .groupBy("ip")
        .agg(count("*").alias("approx_events"))
    )
    total = counts.agg(F.sum("approx_events")).scalar()
    return counts.withColumn("total_events", total).filter(
        col("approx_events") * share_denominator >= col("total_events")
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses, such as gateways and bots, that send at least 0.2% of all traffic."""
    return find_heavy_hitter_ips(read_table(spark, data_dir, "raw_events"))
