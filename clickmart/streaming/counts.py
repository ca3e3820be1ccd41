"""Streaming counts per store, category, product and day, updated as late events arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions.text import is_non_empty
from clickmart.functions.times import HOUR, MINUTE, window_start
from clickmart.operators.catalog import latest_value_per_key, or_unknown
from clickmart.operators.events import curate_messages, decode_events, timed
from clickmart.operators.joins import lookup
from clickmart.operators.ranking import top_per_group
from clickmart.operators.star import fact_rows, key_events
from clickmart.schemas import CART_ADD, PRODUCT_VIEW, PURCHASE
from clickmart.session import cached, scratch_folder
from clickmart.sources.tables import read_table
from clickmart.sources.topics import Topic, local_topic
from clickmart.sources.upserts import UpsertTable
from clickmart.streaming.runner import Run, start_batches
from clickmart.streaming.tally import IncrementalAggregate

STORE_COUNTS = IncrementalAggregate(
    keys={"window_start": "timestamp", "store_id": "string"},
    measures={"events": F.sum, "carts": F.sum, "purchases": F.sum},
)
CATEGORY_COUNTS = IncrementalAggregate(
    keys={"hour_start": "timestamp", "category": "string"}, measures={"views": F.sum}
)
PRODUCT_COUNTS = IncrementalAggregate(
    keys={"window_start": "timestamp", "product_id": "string"},
    measures={"views": F.sum},
)
DAILY_VIEWS = IncrementalAggregate(
    keys={"date_id": "bigint", "store_id": "bigint", "product_id": "bigint"},
    measures={"views": F.sum, "new_views": F.sum, "last_time_stamp": F.max},
)

TRENDING_SCHEMA = {
    "window_start": "timestamp",
    "position": "int",
    "product_id": "string",
    "views": "bigint",
}


def _extract_product_views(messages: DataFrame) -> DataFrame:
    events = timed(decode_events(messages, ["time_stamp", "collection", "product_id"]))
    return events.filter(col("collection") == PRODUCT_VIEW).select(
        "event_time", "product_id"
    )


def store_count_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of ``start_store_counts``."""
    return STORE_COUNTS.table(spark, f"{folder}/store_counts")


def start_store_counts(
    spark: SparkSession, topic: Topic, folder: str, run: Run
) -> StreamingQuery:
    """Count events, cart additions and purchases per store in five-minute event-time windows."""
    table = store_count_table(spark, folder)
    events = decode_events(
        topic.read_stream(spark), ["time_stamp", "store_id", "collection"]
    )
    counts = timed(events).select(
        window_start(col("event_time"), 5 * MINUTE).alias("window_start"),
        "store_id",
        lit(1).alias("events"),
        col("collection").eqNullSafe(CART_ADD).cast("int").alias("carts"),
        col("collection").eqNullSafe(PURCHASE).cast("int").alias("purchases"),
    )
    return start_batches(
        counts, lambda df, batch_id: STORE_COUNTS.add(table, df, batch_id), run
    )


def stream_store_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the local topic into five-minute counts per store and return them."""
    work_dir = work_dir or scratch_folder(spark, "store-counts")
    topic = local_topic(data_dir)
    start_store_counts(spark, topic, work_dir, Run.once(work_dir)).awaitTermination()
    return store_count_table(spark, work_dir).read()


def category_count_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of ``start_category_counts``."""
    return CATEGORY_COUNTS.table(spark, f"{folder}/category_counts")


def start_category_counts(
    spark: SparkSession,
    topic: Topic,
    read_catalog: Callable[[], DataFrame],
    folder: str,
    run: Run,
) -> StreamingQuery:
    """Count views per hour and category, reloading the catalog for every batch.

    Views are pre-aggregated before the catalog join, so a hot product contributes one row per hour.
    Only catalog revisions for products in the batch are aggregated.
    """
    table = category_count_table(spark, folder)

    def update_counts(views: DataFrame, batch_id: str) -> None:
        hour = window_start(col("event_time"), HOUR).alias("hour_start")
        counts = views.groupBy(hour, "product_id").agg(count("*").alias("views"))
        with cached(counts):
            revisions = lookup(read_catalog(), counts, ["product_id"], "left_semi")
            categories = latest_value_per_key(revisions, "product_id", "category")
            enriched = lookup(counts, categories, ["product_id"])
            enriched = enriched.withColumn("category", or_unknown("category"))
            CATEGORY_COUNTS.add(table, enriched, batch_id)

    return start_batches(
        _extract_product_views(topic.read_stream(spark)), update_counts, run
    )


def stream_category_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the local topic into hourly views per catalog category and return them."""
    work_dir = work_dir or scratch_folder(spark, "category-counts")
    start_category_counts(
        spark,
        local_topic(data_dir),
        lambda: read_table(spark, data_dir, "product_catalog"),
        work_dir,
        Run.once(work_dir),
    ).awaitTermination()
    return category_count_table(spark, work_dir).read()


def trending_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of ``start_trending_products``."""
    return UpsertTable(
        spark, f"{folder}/trending", TRENDING_SCHEMA, ["window_start", "position"]
    )


def start_trending_products(
    spark: SparkSession, topic: Topic, folder: str, run: Run, size: int = 3
) -> StreamingQuery:
    """Rank the most viewed products in one-hour windows that slide every 15 minutes.

    Counts never decrease, so only a window's previous top products and those updated by the
    batch can make its new top N. The window's other products are not re-ranked.
    """
    counts = PRODUCT_COUNTS.table(spark, f"{folder}/product_counts")
    trending = trending_table(spark, folder)

    def update_rankings(views: DataFrame, batch_id: str) -> None:
        PRODUCT_COUNTS.add(counts, views, batch_id)
        updated_counts = counts.written_by(batch_id)
        previous_top = trending.read(
            matching=updated_counts.select("window_start").distinct()
        )
        candidates = (
            previous_top.drop("position")
            .unionByName(updated_counts)
            .groupBy("window_start", "product_id")
            .agg(F.max("views").alias("views"))
        )
        order_by = [desc("views"), "product_id"]
        trending.upsert(
            top_per_group(candidates, ["window_start"], order_by, size), batch_id
        )

    window = F.window("event_time", "60 minutes", "15 minutes")
    views = (
        _extract_product_views(topic.read_stream(spark))
        .filter(is_non_empty("product_id"))
        .select(
            window["start"].alias("window_start"), "product_id", lit(1).alias("views")
        )
    )
    return start_batches(views, update_rankings, run)


def stream_trending_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the local topic and return the top three products per one-hour sliding window."""
    work_dir = work_dir or scratch_folder(spark, "trending")
    topic = local_topic(data_dir)
    start_trending_products(
        spark, topic, work_dir, Run.once(work_dir)
    ).awaitTermination()
    return trending_table(spark, work_dir).read()


def daily_view_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of ``start_daily_views``."""
    return DAILY_VIEWS.table(spark, f"{folder}/daily_views")


def start_daily_views(
    spark: SparkSession,
    topic: Topic,
    read_facts: Callable[[], DataFrame],
    folder: str,
    run: Run,
) -> StreamingQuery:
    """Count views per day, store and product, backfilling from stored facts on first start only."""
    table = daily_view_table(spark, folder)

    def merge_facts(facts: DataFrame, batch_id: str, is_new: bool) -> None:
        measures = {
            "views": lit(1),
            "new_views": lit(int(is_new)),
            "last_time_stamp": col("time_stamp"),
        }
        DAILY_VIEWS.add(table, facts.withColumns(measures), batch_id)

    def merge_messages(messages: DataFrame, batch_id: str) -> None:
        merge_facts(
            fact_rows(key_events(curate_messages(messages))), batch_id, is_new=True
        )

    if table.is_new():
        merge_facts(read_facts(), "stored-facts", is_new=False)
    return start_batches(
        topic.read_stream(spark).select("msg_value"), merge_messages, run
    )


def daily_aggregate_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the warehouse's views per day, store and product, then merge in the local topic."""
    work_dir = work_dir or scratch_folder(spark, "daily-views")
    start_daily_views(
        spark,
        local_topic(data_dir),
        lambda: read_table(spark, data_dir, "wh_fact_view"),
        work_dir,
        Run.once(work_dir),
    ).awaitTermination()
    return daily_view_table(spark, work_dir).read()
