"""IP geolocation for the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from clickmart.functions.urls import ipv4_to_number
from clickmart.operators.ranges import with_block_attributes
from clickmart.session import materialize, scratch_folder
from clickmart.sources.tables import read_table, write_table

LOCATION_COLUMNS = ("location_id", "country", "city")


def geolocate_facts(facts: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Add the location of the narrowest block containing each fact's IPv4 address, or nulls."""
    return with_block_attributes(
        facts.drop("location_id"),
        ipv4_to_number(col("ip_address")),
        ip_blocks,
        LOCATION_COLUMNS,
    )


def build_location_dimension(facts: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Build the location dimension, with one row per ``location_id`` referenced by the facts."""
    locations = ip_blocks.groupBy("location_id").agg(
        F.max(struct("country", "city")).alias("names")
    )
    referenced = locations.join(facts.select("location_id").distinct(), "location_id")
    return referenced.select("location_id", "names.*")


def fact_location_fill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table with ``location_id`` backfilled, and write the location dimension."""
    work_dir = work_dir or scratch_folder(spark, "located")
    facts = read_table(spark, data_dir, "wh_fact_view")
    ip_blocks = read_table(spark, data_dir, "ip_blocks")
    geolocated = materialize(geolocate_facts(facts, ip_blocks), "located")
    stored_facts = write_table(
        geolocated.select(facts.columns), work_dir, "wh_fact_view", "date_id"
    )
    write_table(
        build_location_dimension(stored_facts, ip_blocks), work_dir, "wh_dim_location"
    )
    return geolocated.select("view_id", "ip_address", *LOCATION_COLUMNS)
