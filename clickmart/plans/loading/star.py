"""The six star schema tables, each built independently from the event archive."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import star
from clickmart.operators.events import curate_events
from clickmart.schemas import DIMENSION_KEYS
from clickmart.session import materialize
from clickmart.sources.tables import read_table, write_table


def _read_keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.key_events(curate_events(read_table(spark, data_dir, "raw_events")))


def fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per event, with computed keys."""
    return star.fact_rows(_read_keyed_events(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per distinct event date."""
    return star.date_rows(_read_keyed_events(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per key. Events do not include product names."""
    return star.member_rows(_read_keyed_events(spark, data_dir), "dim_product")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension: one row per key. Events do not include store names."""
    return star.member_rows(_read_keyed_events(spark, data_dir), "dim_store")


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension: one row per key, with the email from its earliest event."""
    return star.member_rows(_read_keyed_events(spark, data_dir), "dim_user")


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension: one row per key, with attributes from its earliest event."""
    return star.member_rows(_read_keyed_events(spark, data_dir), "dim_device")


def star_decompose(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build all dimensions from the event archive and count the facts per dimension row.

    The archive is scanned once. If ``work_dir`` is set, the five dimensions are also written there.
    """
    members = star.all_members(_read_keyed_events(spark, data_dir))
    if work_dir:
        members = materialize(members, "members")
        for dimension in DIMENSION_KEYS:
            write_table(
                star.select_dimension(members, dimension), work_dir, f"wh_{dimension}"
            )
    return members.drop("earliest")
