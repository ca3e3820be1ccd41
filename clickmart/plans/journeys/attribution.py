"""Last-touch and Markov chain attribution of purchases to marketing campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from clickmart.functions.text import normalize_label
from clickmart.functions.times import DAY
from clickmart.operators.events import device_events
from clickmart.operators.joins import lookup
from clickmart.operators.markov import BUY, LEAVE, START, removal_effects
from clickmart.operators.timeline import RunningAggregate, with_running_aggregates
from clickmart.schemas import PURCHASE
from clickmart.session import materialize, materialize_with_metrics
from clickmart.sources.tables import read_table

_IS_TOUCH = "trim(utm_source) != ''"
_IS_PURCHASE = f"collection = '{PURCHASE}'"


def last_touch(events: DataFrame, lookback: int = 7 * DAY) -> DataFrame:
    """Count purchases by the device's last-touch campaign, or null if none within ``lookback``."""
    events = device_events(events)
    campaign_cols = (
        normalize_label(tag).alias(tag) for tag in ("utm_source", "utm_medium")
    )
    timeline = (
        events.filter(f"{_IS_TOUCH} OR {_IS_PURCHASE}")
        .groupBy("device_id", "at")
        .agg(
            F.max(when(expr(_IS_TOUCH), struct("at", *campaign_cols))).alias("touch"),
            count_if(expr(_IS_PURCHASE)).alias("purchases"),
        )
    )
    attributed_touch = when(col("at") - col("touch.at") <= lookback, col("touch"))
    timeline, metrics = materialize_with_metrics(
        timeline, "moments", purchases=F.sum("purchases")
    )
    return (
        with_running_aggregates(
            timeline, ["device_id"], touch=RunningAggregate(F.max, col("touch"))
        )
        .filter("purchases > 0")
        .groupBy(
            *(attributed_touch[tag].alias(tag) for tag in ("utm_source", "utm_medium"))
        )
        .agg(
            F.sum("purchases").alias("purchases"),
            count_distinct("device_id").alias("devices"),
        )
        .withColumn("share", try_divide("purchases", lit(metrics["purchases"] or 0)))
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its device's last campaign touch within a seven-day lookback."""
    return last_touch(read_table(spark, data_dir, "raw_events"))


def count_journey_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``steps``) from ``state`` to ``next_state`` across all device journeys.

    A journey begins at ``START``, passes through the device's channel touchpoints, and ends in
    ``BUY`` at the first purchase, or in ``LEAVE`` if there is none.
    """
    events = device_events(events)
    devices = events.groupBy("device_id").agg(
        F.min(when(expr(_IS_PURCHASE), col("at"))).alias("bought_at")
    )
    channel = normalize_label("utm_source").alias("channel")
    touches = events.filter(_IS_TOUCH).select("device_id", "at", channel).distinct()
    touches = lookup(touches, devices, ["device_id"]).filter(
        "bought_at IS NULL OR at <= bought_at"
    )
    touches = materialize(touches.drop("bought_at"), "touches")

    touch = struct("at", "channel")
    state = coalesce("previous.channel", lit(START)).alias("state")
    channel_transitions = with_running_aggregates(
        touches,
        ["device_id"],
        ["at", "channel"],
        previous=RunningAggregate(F.max, touch, inclusive=False),
    ).select(state, col("channel").alias("next_state"))
    last_touches = touches.groupBy("device_id").agg(F.max(touch).alias("previous"))
    terminal_transitions = devices.join(last_touches, "device_id", "left").select(
        state, when(isnull("bought_at"), LEAVE).otherwise(BUY).alias("next_state")
    )
    return (
        channel_transitions.union(terminal_transitions)
        .groupBy("state", "next_state")
        .agg(count("*").alias("steps"))
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate conversion credit to campaign sources in proportion to their removal effects."""
    effects = removal_effects(
        count_journey_transitions(read_table(spark, data_dir, "raw_events"))
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "credit_share", try_divide("removal_effect", total_effect)
    )
