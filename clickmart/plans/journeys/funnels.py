"""Conversion funnels from view to cart to purchase, tracked per device and product."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lower,
    timestamp_micros,
    trim,
    when,
)

from clickmart.functions.sums import sum_if
from clickmart.functions.times import DAY, MINUTE, SECOND
from clickmart.operators.events import product_events
from clickmart.operators.joins import lookup
from clickmart.operators.timeline import (
    RunningAggregate,
    with_bounded_window,
    with_running_aggregates,
)
from clickmart.schemas import CART_ADD, PRODUCT_VIEW, PURCHASE
from clickmart.session import materialize
from clickmart.sources.tables import read_table

DEVICE_PRODUCT_KEYS = ["device_id", "product_id"]


def _is_event_type(event_type: str) -> Column:
    return col("collection") == event_type


def funnel(events: DataFrame) -> DataFrame:
    """Count the devices that view each product, then add it to the cart, then purchase it.

    Each step is the minimum timestamp at or after the previous step, which avoids a sort.
    """
    steps = {"viewed": PRODUCT_VIEW, "carted": CART_ADD, "purchased": PURCHASE}
    # Views dominate the event volume, and only the first per device and product is needed.
    timeline = materialize(
        product_events(events, *steps.values())
        .groupBy(
            *DEVICE_PRODUCT_KEYS,
            "collection",
            when(~_is_event_type(PRODUCT_VIEW), col("at")).alias("own"),
        )
        .agg(F.min("at").alias("at"))
        .drop("own"),
        "funnel",
    )
    step_times = timeline.filter(_is_event_type(PRODUCT_VIEW)).selectExpr(
        *DEVICE_PRODUCT_KEYS, "at AS viewed"
    )
    for prev_step, step in pairwise(steps):
        candidates = lookup(
            timeline.filter(_is_event_type(steps[step])),
            step_times,
            DEVICE_PRODUCT_KEYS,
            "inner",
        )
        first_matches = (
            candidates.filter(f"at >= {prev_step}")
            .groupBy(DEVICE_PRODUCT_KEYS)
            .agg(F.min("at").alias(step))
        )
        step_times = step_times.join(first_matches, DEVICE_PRODUCT_KEYS, "left")
    return step_times.groupBy("product_id").agg(
        *(count(step).alias(step) for step in steps),
        (avg(col("purchased") - col("viewed")) / SECOND).alias(
            "mean_seconds_to_purchase"
        ),
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per product, the devices that reach each step from view to purchase."""
    return funnel(read_table(spark, data_dir, "raw_events"))


def abandoned_carts(events: DataFrame, timeout: int = DAY) -> DataFrame:
    """Return cart additions not purchased within ``timeout``, with any later purchase time."""
    timeline = (
        product_events(events, CART_ADD, PURCHASE)
        .groupBy(*DEVICE_PRODUCT_KEYS, "at")
        .agg(
            bool_or(_is_event_type(CART_ADD)).alias("added"),
            bool_or(_is_event_type(PURCHASE)).alias("bought"),
        )
    )
    next_purchase = RunningAggregate(F.min, when(col("bought"), col("at")), ahead=True)
    return (
        with_running_aggregates(timeline, DEVICE_PRODUCT_KEYS, bought_at=next_purchase)
        .filter(f"added AND (bought_at IS NULL OR bought_at - at > {timeout})")
        .select(
            *DEVICE_PRODUCT_KEYS,
            timestamp_micros("at").alias("added_at"),
            timestamp_micros("bought_at").alias("recovered_at"),
        )
    )


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cart additions that were not purchased within a day."""
    return abandoned_carts(read_table(spark, data_dir, "raw_events"))


def view_to_cart_conversions(
    events: DataFrame, conversion_window: int = 30 * MINUTE
) -> DataFrame:
    """Compute view-to-cart conversion within ``conversion_window``, by recommendation flags."""
    normalized_flag = lower(trim("show_recommendation"))
    is_shown = (
        when(normalized_flag == "true", True)
        .when(normalized_flag == "false", False)
        .alias("shown")
    )
    # Negate timestamps so that the lookback window finds the next cart addition.
    timeline = (
        product_events(events, PRODUCT_VIEW, CART_ADD)
        .groupBy(
            *DEVICE_PRODUCT_KEYS,
            (-col("at")).alias("at"),
            "collection",
            is_shown,
            "recommendation",
        )
        .count()
    )

    def compute_time_to_cart(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            "wait": col("at")
            - F.max(when(_is_event_type(CART_ADD), col("at"))).over(running_window)
        }

    return (
        with_bounded_window(
            timeline, DEVICE_PRODUCT_KEYS, compute_time_to_cart, conversion_window
        )
        .filter(_is_event_type(PRODUCT_VIEW))
        .groupBy("shown", "recommendation")
        .agg(
            F.sum("count").alias("views"),
            sum_if(col("wait") <= conversion_window, "count").alias("converted"),
        )
        .withColumn("conversion_rate", col("converted") / col("views"))
    )


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare add-to-cart rates for recommended and other product views."""
    return view_to_cart_conversions(read_table(spark, data_dir, "raw_events"))
