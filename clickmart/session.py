"""Spark session setup for the CLI, and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickmart.sources.storage import Storage

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs reuse more plans than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# The paths written by ``materialize`` in this process, and the DataFrames that read them.
_materialized: set[str] = set()
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master and resources via ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``) shared by all executors.

    If none is set, local mode falls back to a temporary directory. On a cluster this raises
    instead, because a node-local directory would be lost if its node failed.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="clickmart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/clickmart/{label}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder. Spark can clean up the files once unreferenced."""
    sc = rows.sparkSession.sparkContext
    root = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, where estimation errors would otherwise compound across iterations.
    """
    root = shared_folder(rows.sparkSession)
    path = Storage(rows.sparkSession, root).new_name(f"{root}/clickmart/{label}")
    rows.write.parquet(path)
    _materialized.add(path)
    df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folders[df] = path
    return df


def ensure_materialized(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to avoid recomputation, unless already materialized or cached."""
    return rows if rows in _folders or rows.is_cached else materialize(rows, label)


def release(*dfs: DataFrame) -> None:
    """Delete the files of any ``dfs`` returned by ``materialize``. Do not read those again."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            _remove(df.sparkSession, folder)


def _remove(spark: SparkSession, folder: str) -> None:
    if folder in _materialized:
        Storage(spark, folder).remove(folder)
        _materialized.remove(folder)


def materialize_with_metrics(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics in the same job."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in measures.items())
    )
    return materialize(observed, label), observation.get


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the context on exit. Consume results before exiting."""
    existing_folders = set(_materialized)
    try:
        yield
    finally:
        for folder in _materialized - existing_folders:
            _remove(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run a Spark action for several tables concurrently, as one small table underuses a cluster.

    Wait for all actions to finish. If any fail, raise the first error in ``names`` order.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
