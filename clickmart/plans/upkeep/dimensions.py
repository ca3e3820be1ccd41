"""Dimension maintenance: deduplication, attribute backfills and inferred members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    timestamp_seconds,
    unix_date,
)

from clickmart.functions import agents
from clickmart.functions.keys import member_key
from clickmart.operators import star
from clickmart.operators.catalog import latest_value_per_key
from clickmart.operators.joins import union_all
from clickmart.schemas import DIMENSION_KEYS, FACT_TABLE, STAR
from clickmart.session import materialize, scratch_folder, run_concurrently
from clickmart.sources.tables import read_table, write_table


def compact(dimension: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, adding total (``stored_rows``) and distinct (``variants``) row counts.

    The maximum row in struct order is kept intact, so a non-null attribute is preferred to null.
    """
    attributes = struct(*(name for name in dimension.columns if name != key))
    row_counts = dimension.groupBy(*dimension.columns).count()
    deduplicated = row_counts.groupBy(key).agg(
        F.max(attributes).alias("survivor"),
        F.sum("count").alias("stored_rows"),
        count("*").alias("variants"),
    )
    return deduplicated.select(key, "survivor.*", "stored_rows", "variants")


def dimension_compact(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the five dimensions with one row per key, and report each key's prior row counts."""
    work_dir = work_dir or scratch_folder(spark, "compacted")
    compacted = {
        name: compact(read_table(spark, data_dir, f"wh_{name}"), key)
        for name, key in DIMENSION_KEYS.items()
    }
    _write_dimensions(spark, compacted, work_dir)
    return union_all(
        compacted[name].selectExpr(
            f"'{name}' AS dimension", f"{key} AS key_value", "stored_rows", "variants"
        )
        for name, key in DIMENSION_KEYS.items()
    )


def fill_names(
    dimension: DataFrame, catalog: DataFrame, key: str, name_col: str
) -> DataFrame:
    """Return one row per dimension key with its catalog name, or else its maximum stored name."""
    stored_names = dimension.groupBy(key).agg(F.max(name_col).alias("stored_name"))
    return stored_names.join(catalog.select(key, name_col), key, "left").select(
        key,
        coalesce(name_col, "stored_name").alias(name_col),
        isnotnull(name_col).alias("from_catalog"),
    )


def dimension_names_fill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the product and store dimensions with names backfilled from their catalogs."""
    revisions = read_table(spark, data_dir, "product_catalog").dropna(
        subset="product_name"
    )
    product_key = member_key(col("product_id")).cast("long").alias("product_id")
    catalogs = {
        "dim_product": latest_value_per_key(revisions, product_key, "product_name"),
        "dim_store": read_table(spark, data_dir, "store_catalog"),
    }
    enriched = {
        name: fill_names(
            read_table(spark, data_dir, f"wh_{name}"), catalog, *STAR[name]
        )
        for name, catalog in catalogs.items()
    }
    _write_dimensions(spark, enriched, work_dir or scratch_folder(spark, "named"))
    return union_all(
        df.toDF("key_value", "name", "from_catalog").select(
            lit(name).alias("dimension"), "*"
        )
        for name, df in enriched.items()
    )


def classify_devices(devices: DataFrame) -> DataFrame:
    """Derive ``os``, ``device_model`` and ``device_type`` from each row's user agent."""
    user_agent = col("user_agent")
    return devices.withColumns(
        {
            "os": agents.operating_system(user_agent),
            "device_model": agents.device_model(user_agent),
            "device_type": agents.device_type(user_agent),
        }
    )


def dim_device_classify(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add OS, model and type to the device dimension, and list them per device and user agent."""
    devices = classify_devices(read_table(spark, data_dir, "wh_dim_device"))
    stored = write_table(
        devices, work_dir or scratch_folder(spark, "classified"), "wh_dim_device"
    )
    return stored.select(
        "device_id", "user_agent", "os", "device_model", "device_type"
    ).distinct()


def build_inferred_members(orphan_keys: DataFrame, dimension_name: str) -> DataFrame:
    """Build inferred members for orphan keys. Only date attributes can be derived from the key."""
    key = DIMENSION_KEYS[dimension_name]
    members = orphan_keys.filter(col("dimension") == dimension_name).select(
        col("key_value").alias(key)
    )
    if dimension_name == "dim_date":
        iso_date = regexp_replace(
            format_string("%08d", key), r"(\d\d)(\d\d)\z", "-$1-$2"
        )
        midnight = timestamp_seconds(
            unix_date(iso_date.try_cast("date")).cast("long") * 86_400
        )
        members = star.with_date_attributes(members.withColumn("event_time", midnight))
    return star.as_star_table(members, dimension_name)


def orphan_members_fill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the dimensions with an inferred member per orphan fact key, and return those keys.

    This restores referential integrity: an inner join to a dimension retains every fact with a
    non-null foreign key.
    """
    tables = {name: read_table(spark, data_dir, f"wh_{name}") for name in STAR}
    fact_keys = star.count_facts_per_key(tables[FACT_TABLE]).dropna(subset="key_value")
    dim_keys = star.dimension_keys(tables).distinct()
    orphan_keys = materialize(
        fact_keys.join(dim_keys, dim_keys.columns, "left_anti"), "orphans"
    )
    backfilled = {
        name: tables[name].unionByName(build_inferred_members(orphan_keys, name))
        for name in DIMENSION_KEYS
    }
    _write_dimensions(spark, backfilled, work_dir or scratch_folder(spark, "completed"))
    return orphan_keys


def _write_dimensions(
    spark: SparkSession, dimensions: dict[str, DataFrame], output_dir: str
) -> None:
    def write_dimension(name: str) -> None:
        write_table(dimensions[name].select(*STAR[name]), output_dir, f"wh_{name}")

    run_concurrently(spark, write_dimension, dimensions)
