"""Split curated events into the fact table and its five dimensions.

Where the events of a member disagree, its earliest event supplies the attributes. That choice is
an aggregate, so it does not depend on row order and each task reduces a hot key to a single row
before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    month,
    raise_error,
    struct,
    when,
    year,
    zeroifnull,
)

from clickmart.functions import keys, times
from clickmart.operators.joins import union_all
from clickmart.operators.ranking import nulls_last
from clickmart.schemas import DIMENSION_KEYS, FACT_TABLE, STAR, STAR_KEYS

# The event field that each member key is computed from.
KEY_SOURCES = {
    "product_id": "product_id",
    "store_id": "store_id",
    "user_id": "user_id_db",
    "device_id": "device_id",
}

# The attributes of each dimension that events can supply.
MEMBER_ATTRIBUTES = {
    "dim_product": (),
    "dim_store": (),
    "dim_user": ("email_address",),
    "dim_device": ("raw_device_id", "resolution", "user_agent"),
}


def key_events(
    events: DataFrame, keep_null_ids: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Reduce curated events to their keys and the attributes that the star schema stores."""
    time = col("event_time")
    members = (
        keys.member_key(col(source), keep_null_ids).alias(key)
        for key, source in KEY_SOURCES.items()
    )
    return events.select(
        keys.event_key(col("original_id"), col("ip"), time).alias("view_id"),
        *members,
        keys.day_key(times.utc_date(time)).alias("date_id"),
        col("ip").alias("ip_address"),
        col("device_id").alias("raw_device_id"),
        "event_time",
        "api_version",
        "referrer_url",
        "email_address",
        "resolution",
        "user_agent",
        *keep,
    )


def as_star_table(rows: DataFrame, table: str) -> DataFrame:
    """Select a table's columns in order, with typed nulls for those that events cannot fill."""
    present = set(rows.columns)
    return rows.selectExpr(
        *(
            name if name in present else f"CAST(NULL AS {kind}) AS {name}"
            for name, kind in STAR[table].items()
        )
    )


def fact_rows(keyed: DataFrame) -> DataFrame:
    """One fact for each keyed event, without a shuffle."""
    stamped = keyed.withColumn(
        "time_stamp", times.whole_second_millis(col("event_time"))
    )
    return as_star_table(stamped, FACT_TABLE)


def member_rows(keyed: DataFrame, dimension: str) -> DataFrame:
    """One row of the product, store, user or device dimension for each non-null key."""
    key = DIMENSION_KEYS[dimension]
    known = keyed.filter(col(key).isNotNull())
    return as_star_table(
        _earliest_per_key(known, key, MEMBER_ATTRIBUTES[dimension]), dimension
    )


def _earliest_per_key(
    keyed: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    if not attributes:
        return keyed.select(key).distinct()
    event = struct(*nulls_last("event_time"), *attributes)
    return (
        keyed.groupBy(key).agg(F.min(event).alias("earliest")).select(key, "earliest.*")
    )


def with_date_attributes(rows: DataFrame) -> DataFrame:
    """Add the date dimension's attributes of ``event_time``."""
    date = times.utc_date(col("event_time"))
    return rows.withColumns(
        {
            "full_date": date,
            "hour": times.utc_hour(col("event_time")),
            "day": dayofmonth(date),
            "month": month(date),
            "year": year(date),
            "is_weekend": times.is_weekend(date),
        }
    )


def date_rows(keyed: DataFrame) -> DataFrame:
    """One row per day, with the hour of its first event. Undated events give one all-null row."""
    days = keyed.groupBy("date_id").agg(F.min("event_time").alias("event_time"))
    return as_star_table(with_date_attributes(days), "dim_date")


def star_tables(keyed: DataFrame) -> dict[str, DataFrame]:
    """All six tables of a batch of keyed events, in loading order."""
    members = {
        dimension: member_rows(keyed, dimension) for dimension in MEMBER_ATTRIBUTES
    }
    return {**members, "dim_date": date_rows(keyed), FACT_TABLE: fact_rows(keyed)}


def all_members(keyed: DataFrame) -> DataFrame:
    """The members of all five dimensions from one pass over the events.

    Each has its ``dimension``, ``key_value``, number of ``facts`` and ``earliest`` event.
    """
    owners = {
        name: owner for owner, names in MEMBER_ATTRIBUTES.items() for name in names
    }
    own = (
        when(col("dimension") == owners[name], col(name)).alias(name) for name in owners
    )
    event = struct(*nulls_last("event_time"), *own, "event_time")
    columns = [col(key).alias(dimension) for dimension, key in DIMENSION_KEYS.items()]
    return (
        keyed.unpivot(["event_time", *owners], columns, "dimension", "key_value")
        .groupBy("dimension", "key_value")
        .agg(count("*").alias("facts"), F.min(event).alias("earliest"))
    )


def select_dimension(members: DataFrame, dimension: str) -> DataFrame:
    """One dimension, with all its columns, out of ``all_members``."""
    own = members.filter(col("dimension") == dimension)
    events = own.select(col("key_value").alias(DIMENSION_KEYS[dimension]), "earliest.*")
    return as_star_table(with_date_attributes(events), dimension)


def count_facts_per_key(
    facts: DataFrame, dimensions: Sequence[str] = tuple(DIMENSION_KEYS)
) -> DataFrame:
    """Count ``facts`` per ``dimension`` and ``key_value``, for all dimensions in one pass."""
    columns = [
        col(DIMENSION_KEYS[dimension]).alias(dimension) for dimension in dimensions
    ]
    return (
        facts.unpivot([], columns, "dimension", "key_value")
        .groupBy("dimension", "key_value")
        .agg(count("*").alias("facts"))
    )


def dimension_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The ``dimension`` and ``key_value`` of every row of the five dimension tables."""
    return union_all(
        tables[dimension].select(
            lit(dimension).alias("dimension"), col(key).alias("key_value")
        )
        for dimension, key in DIMENSION_KEYS.items()
    )


def key_sum(key: Column, times: Column | int = 1) -> Column:
    """The sum of the non-null keys, each taken some ``times``; 0 if there are none.

    A sum beyond 64 bits, as the keys of ten billion facts can give, is an error in every session.
    """
    total = zeroifnull(F.sum(key * lit(times).cast("decimal(17)")))
    return coalesce(
        total.try_cast("long"), raise_error("The sum of the keys exceeds 64 bits")
    )


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each star table: its rows, its distinct keys (null is one) and the sum of its keys."""
    stored = (
        rows.selectExpr(
            f"'{name}' AS table_name", f"bigint({STAR_KEYS[name]}) AS key", "1 AS n"
        )
        for name, rows in tables.items()
    )
    # One row that counts for nothing keeps an empty table in the report.
    names = tables[FACT_TABLE].sparkSession.range(1, numPartitions=1)
    names = names.select(explode(lit(list(tables))).alias("table_name"))
    return (
        union_all([*stored, names])
        .groupBy("table_name", "key")
        .agg(F.sum("n").alias("n"))
        .groupBy("table_name")
        .agg(
            zeroifnull(F.sum("n")).alias("row_count"),
            count("n").alias("distinct_keys"),
            key_sum(col("key"), col("n")).alias("key_sum"),
        )
    )


def id_keys(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each distinct ``raw_id`` of some raw id ``fields``, its ``events`` and its ``key_value``."""
    raw_id = col("raw_id")
    key = when(col("field") == "_id", keys.hash_key(raw_id)).otherwise(
        keys.member_key(raw_id)
    )
    return (
        events.unpivot([], list(fields), "field", "raw_id")
        .groupBy("field", "raw_id")
        .agg(count("*").alias("events"))
        .withColumn("key_value", key)
    )
