"""Helpers for starting and stopping ``foreachBatch`` streaming queries."""

import logging
import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmart.session import cached

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "30 seconds"
_POLL_SECONDS = 0.2

# Keep state on executor disks, where each batch reads and checkpoints only the keys it touches.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger interval of a streaming query.

    If ``interval`` is None, the query processes all available messages and then stops.
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL

    @classmethod
    def once(cls, work_dir: str) -> "Run":
        """Return an ``availableNow`` configuration that checkpoints under ``work_dir``."""
        return cls(f"{work_dir}/checkpoint", interval=None)


def start_batches(
    stream: DataFrame, handler: BatchHandler, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Call ``handler(df, batch_id)`` for each micro-batch, then commit its offsets.

    A failed batch is retried with the same ID, so sinks can write idempotently.
    Epoch IDs reset with a new checkpoint, so the batch ID includes the checkpoint's query ID.
    """

    def process_batch(df: DataFrame, epoch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError("Spark did not tell which stream this batch belongs to")
        handler(df, f"{query_id}-{epoch_id:010d}")

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", run.checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_stateful(
    stream: DataFrame, handler: BatchHandler, run: Run
) -> StreamingQuery:
    """Start a stateful query via ``start_batches``. Each batch contains only the updated rows.

    Uses the RocksDB state store unless the session configures another provider.
    """

    def process_batch(df: DataFrame, batch_id: str) -> None:
        with cached(df):
            # Force evaluation so Spark commits state even if the sinks already have this batch.
            df.count()
            handler(df, batch_id)

    with _start_lock, _use_state_store_settings(stream.sparkSession):
        return start_batches(stream, process_batch, run, "update")


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since queries copy the session config at startup."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stop_after_batch(query: StreamingQuery) -> None:
    """Wait for the current batch to finish writing, then stop the query."""

    def get_last_trigger() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    last_trigger = get_last_trigger()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_trigger() == last_trigger
    ):
        query.awaitTermination(_POLL_SECONDS)
    query.stop()


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query ends or fails, shutting down gracefully on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if stop_requested.is_set():
                log.info("Stopping after the current batch")
                stop_after_batch(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
