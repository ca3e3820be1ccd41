"""Slowly changing dimensions: SCD Type 1 for users and SCD Type 2 for devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    when,
)

from clickmart.functions.keys import member_key
from clickmart.functions.text import empty_as_null, is_non_empty
from clickmart.operators.events import decode_events, device_events, normalize_events
from clickmart.operators.timeline import RunningAggregate, with_running_aggregates
from clickmart.session import materialize, materialize_with_metrics, scratch_folder
from clickmart.sources.tables import has_table, read_table, replace_table


def get_latest_emails(messages: DataFrame) -> DataFrame:
    """Return each signed-in user's latest non-empty email. Null event times sort as oldest."""
    fields = ["time_stamp", "user_id_db", "email_address"]
    events = normalize_events(decode_events(messages, fields)).filter(
        is_non_empty("user_id_db")
    )
    email_record = when(
        is_non_empty("email_address"), struct("event_time", "email_address")
    )
    user_id = member_key(col("user_id_db")).cast("long").alias("user_id")
    return events.groupBy(user_id).agg(
        F.max(email_record)["email_address"].alias("email_address")
    )


def detect_user_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge incoming and existing users, adding ``previous_email`` and ``action``.

    A null incoming email does not overwrite the existing one.
    """
    previous = existing.selectExpr(
        "user_id", "email_address AS previous_email", "true AS is_stored"
    )
    email = coalesce("email_address", "previous_email")
    action = (
        when(isnull("is_stored"), "insert")
        .when(email.eqNullSafe(col("previous_email")), "keep")
        .otherwise("update")
    )
    return incoming.join(previous, "user_id", "full").select(
        "user_id",
        email.alias("email_address"),
        "previous_email",
        action.alias("action"),
    )


def dim_user_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest email address from the local topic, and report the changes.

    Writes a plain ``wh_dim_user`` table to ``work_dir`` with one row per key. Subsequent runs merge
    into that table and skip the write if no user has changed.
    """
    work_dir = work_dir or scratch_folder(spark, "users")
    target_exists = has_table(spark, work_dir, "wh_dim_user")
    existing = read_table(spark, work_dir if target_exists else data_dir, "wh_dim_user")
    max_email = F.max(empty_as_null("email_address")).alias("email_address")
    latest_emails = get_latest_emails(read_table(spark, data_dir, "view_messages"))
    users, metrics = materialize_with_metrics(
        detect_user_changes(latest_emails, existing.groupBy("user_id").agg(max_email)),
        "users",
        changes=count_if(col("action") != "keep"),
    )
    if metrics["changes"] or not target_exists:
        replace_table(users.select(existing.columns), work_dir, "wh_dim_user")
    return users


def build_device_history(events: DataFrame) -> DataFrame:
    """Build each device's user agent and resolution history, with validity intervals."""
    valid_events = device_events(
        events.filter(is_non_empty("user_agent") & is_non_empty("resolution"))
    )
    device_states = valid_events.groupBy("device_id", "at").agg(
        F.max(struct("user_agent", "resolution")).alias("setup")
    )
    previous = RunningAggregate(F.max, struct("at", "setup"), inclusive=False)
    changes = (
        with_running_aggregates(device_states, ["device_id"], previous=previous)
        .filter("setup IS DISTINCT FROM previous.setup")
        .select("device_id", "at", "setup.*")
    )
    versions = with_running_aggregates(
        materialize(changes, "device-changes"),
        ["device_id"],
        version=RunningAggregate(F.sum, lit(1)),
        replaced_at=RunningAggregate(F.min, col("at"), ahead=True, inclusive=False),
    )
    return versions.select(
        "device_id",
        col("version").cast("int"),
        "user_agent",
        "resolution",
        timestamp_micros("at").alias("valid_from"),
        timestamp_micros("replaced_at").alias("valid_to"),
        isnull("replaced_at").alias("is_current"),
    )


def dim_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 device dimension with numbered versions from the event archive."""
    return build_device_history(read_table(spark, data_dir, "raw_events"))
