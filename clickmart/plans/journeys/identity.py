"""Identity resolution: map anonymous events to users and devices to visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
    timestamp_micros,
    when,
)

from clickmart.functions.text import empty_as_null, is_non_empty
from clickmart.operators.events import device_events
from clickmart.operators.graph import connected_components
from clickmart.operators.joins import lookup, salted_lookup
from clickmart.operators.timeline import RunningAggregate, with_running_aggregates
from clickmart.session import materialize
from clickmart.sources.tables import read_table


def resolve_users(events: DataFrame) -> DataFrame:
    """Forward-fill missing user IDs per device, then backfill any that remain missing."""
    events = device_events(events).withColumn("user", empty_as_null("user_id_db"))
    join_keys = ["device_id", "at"]
    timeline = events.groupBy(join_keys).agg(
        F.max("user").alias("user"), count("*").alias("count")
    )
    timeline = materialize(timeline, "moments")
    sign_in = when(isnotnull("user"), struct("at", "user"))
    nearest_users = with_running_aggregates(
        timeline,
        ["device_id"],
        earlier=RunningAggregate(F.max, sign_in),
        later=RunningAggregate(F.min, sign_in, ahead=True),
    ).selectExpr(*join_keys, "earlier.user AS earlier", "later.user AS later")
    resolution_basis = (
        when(isnotnull("user"), "own")
        .when(isnotnull("earlier"), "earlier")
        .when(isnotnull("later"), "later")
        .otherwise("none")
    )
    return salted_lookup(events, nearest_users, join_keys, timeline).select(
        col("_id").alias("original_id"),
        "device_id",
        timestamp_micros("at").alias("event_time"),
        coalesce("user", "earlier", "later").alias("resolved_user"),
        resolution_basis.alias("basis"),
    )


def login_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign anonymous events to the user who signed in on the same device before or after."""
    return resolve_users(read_table(spark, data_dir, "raw_events"))


def resolve_visitors(events: DataFrame) -> DataFrame:
    """Group devices connected by sign-ins, using the minimum device ID as the visitor ID.

    Each device is mapped to its minimum user ID. Only devices shared by multiple users then add
    edges, so connected components runs on a much smaller graph than the full set of sign-ins.
    """
    user = empty_as_null("user_id_db").alias("user")
    device_users = (
        events.filter(is_non_empty("device_id")).select("device_id", user).distinct()
    )
    device_nodes = device_users.groupBy("device_id").agg(F.min("user").alias("node"))
    device_links = materialize(
        lookup(device_users, device_nodes, ["device_id"]), "sign-ins"
    )

    components = connected_components(
        device_links.selectExpr("node AS src", "user AS dst")
    )
    members = lookup(
        device_links.dropna(subset="user"), components, ["node"]
    ).withColumn("component", coalesce("component", "node"))
    devices = members.filter("user = node").select("device_id", "component")
    visitors = members.groupBy("component").agg(
        F.min("device_id").alias("visitor_id"),
        count_if(col("user") == col("node")).alias("devices"),
        count_distinct("user").alias("users"),
    )
    anonymous_devices = device_links.filter(isnull("node")).selectExpr(
        "device_id", "device_id AS visitor_id", "1L AS devices", "0L AS users"
    )
    return (
        lookup(devices, visitors, ["component"])
        .drop("component")
        .unionByName(anonymous_devices)
    )


def identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve devices into visitors by following shared sign-ins through any number of hops."""
    return resolve_visitors(read_table(spark, data_dir, "raw_events"))
