"""Landing and exit page metrics for sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    struct,
    substring_index,
    try_divide,
    when,
)

from clickmart.operators.events import device_events
from clickmart.operators.joins import lookup
from clickmart.operators.sessions import (
    TIME_BUCKET_KEYS,
    SESSION_KEYS,
    number_sessions,
    with_time_bucket,
)
from clickmart.schemas import PURCHASE
from clickmart.session import materialize
from clickmart.sources.tables import read_table


def compute_page_metrics(events: DataFrame) -> DataFrame:
    """Count sessions, entrances, bounces, landing page conversions and exits per page.

    A page is a URL without its query string or fragment. Timestamp ties are broken by page. An
    event without a page is not a visit, but it still extends the session and can be a purchase.
    """
    page = substring_index(substring_index("current_url", "?", 1), "#", 1)
    visits = materialize(
        with_time_bucket(device_events(events))
        .groupBy(*TIME_BUCKET_KEYS, nullif(page, lit("")).alias("page"))
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count_if(col("collection") == PURCHASE).alias("purchases"),
        ),
        "page-visits",
    )
    is_visit = isnotnull("page")
    agg_specs = {
        "entrance": (F.min, when(is_visit, struct("first_at", "page"))),
        "exit": (F.max, when(is_visit, struct("last_at", "page"))),
        "least_page": (F.min, "page"),
        "greatest_page": (F.max, "page"),
        "purchases": (F.sum, "purchases"),
    }
    buckets = visits.groupBy(TIME_BUCKET_KEYS).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(agg_func(value).alias(name) for name, (agg_func, value) in agg_specs.items()),
    )
    session_window = Window.partitionBy(SESSION_KEYS)
    session_stats = number_sessions(buckets).select(
        *TIME_BUCKET_KEYS,
        "session_number",
        *(
            agg_func(name).over(session_window).alias(name)
            for name, (agg_func, _) in agg_specs.items()
        ),
    )
    page_flags = lookup(
        visits.filter(is_visit).select(*TIME_BUCKET_KEYS, "page"),
        session_stats,
        TIME_BUCKET_KEYS,
    ).selectExpr(
        *SESSION_KEYS,
        "page",
        "page = entrance.page AS entrances",
        "page = exit.page AS exits",
        "least_page = greatest_page AS bounces",
        "page = entrance.page AND purchases > 0 AS conversions",
    )
    flag_counts = (
        count_if(flag).alias(flag)
        for flag in page_flags.columns[len(SESSION_KEYS) + 1 :]
    )
    return (
        page_flags.distinct()
        .groupBy("page")
        .agg(count("*").alias("sessions"), *flag_counts)
        .withColumn("bounce_rate", try_divide("bounces", "entrances"))
        .withColumn("exit_rate", col("exits") / col("sessions"))
    )


def page_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session entrances, bounces, conversions and exits for each page."""
    return compute_page_metrics(read_table(spark, data_dir, "raw_events"))
