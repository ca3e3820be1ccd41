"""The main job, which loads a stream of JSON events into a star schema."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from pyspark.sql.streaming import StreamingQuery

from clickmart.operators.events import curate_messages
from clickmart.schemas import FACT_TABLE
from clickmart.session import scratch_folder
from clickmart.sources.compaction import compact
from clickmart.sources.topics import Topic, local_topic
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming.ingest import start_deduplication
from clickmart.streaming.relay import relay_into
from clickmart.streaming.runner import BatchHandler, Run, start_batches


def start_star_load(
    spark: SparkSession,
    topic: Topic,
    warehouse: Warehouse,
    run: Run,
    compact_every: int = 0,
) -> StreamingQuery:
    """Load one fact row per message, along with the dimension members it references.

    Nothing is filtered or deduplicated, and late events are stored under their event date. The
    query is stateless apart from its offsets. Decoding runs inside the batch so that Spark can
    prune curated columns that no table stores. For a Parquet warehouse, small files can be
    compacted every ``compact_every`` batches.
    """
    write_batch = _make_batch_writer(warehouse, compact_every)

    def load_batch(messages: DataFrame, batch_id: str) -> None:
        write_batch(curate_messages(messages), batch_id)

    return start_batches(topic.read_stream(spark).select("msg_value"), load_batch, run)


def start_distinct_load(
    spark: SparkSession,
    topic: Topic,
    warehouse: Warehouse,
    run: Run,
    compact_every: int = 0,
) -> StreamingQuery:
    """Like ``start_star_load``, but deduplicate events by ID before loading.

    IDs count as seen only after their facts are written, so a crash causes no loss or duplicates.
    """
    return start_deduplication(
        spark, topic, _make_batch_writer(warehouse, compact_every), run
    )


def _make_batch_writer(warehouse: Warehouse, compact_every: int) -> BatchHandler:
    batch_counter = count(1)

    def write_batch(events: DataFrame, batch_id: str) -> None:
        warehouse.load(events, batch_id)
        if compact_every and next(batch_counter) % compact_every == 0:
            for table in warehouse.tables.values():
                compact(table)

    return write_batch


def _load_all(spark: SparkSession, topic: Topic, work_dir: str) -> DataFrame:
    warehouse = Warehouse.in_folder(spark, work_dir)
    start_star_load(spark, topic, warehouse, Run.once(work_dir)).awaitTermination()
    return warehouse.read(FACT_TABLE)


def star_stream_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the local topic into a star schema and return the stored facts."""
    return _load_all(
        spark, local_topic(data_dir), work_dir or scratch_folder(spark, "star")
    )


def dedup_to_star(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream deduplicated events from the local topic into a star schema and return the facts."""
    work_dir = work_dir or scratch_folder(spark, "distinct-star")
    warehouse = Warehouse.in_folder(spark, work_dir)
    topic = local_topic(data_dir)
    start_distinct_load(spark, topic, warehouse, Run.once(work_dir)).awaitTermination()
    return warehouse.read(FACT_TABLE)


def relay_to_star(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the relay followed by the loader, and aggregate the loaded facts by day and store."""
    work_dir = work_dir or scratch_folder(spark, "relay-to-star")
    relayed_topic = relay_into(spark, data_dir, f"{work_dir}/relay")
    facts = _load_all(spark, relayed_topic, f"{work_dir}/star")
    return facts.groupBy("date_id", "store_id").agg(
        F.count("*").alias("views"),
        count_distinct("product_id").alias("products"),
        count_distinct("user_id").alias("users"),
        count_distinct("device_id").alias("devices"),
    )
