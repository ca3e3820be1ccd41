"""Parquet tables with exactly-once batch writes.

A batch is written to a hidden staging folder and then renamed to ``batch=<name>``. Readers see all
of it or none, and a replayed batch is detected by its folder. Like Spark's own streaming
checkpoints, this requires storage with atomic renames and a single writer per table.
"""

import re
import uuid
from collections.abc import (
    Callable,
    Collection,
    Container,
    Iterable,
    Iterator,
    Sequence,
)
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from clickmart.operators.joins import lookup
from clickmart.schemas import Schema, to_ddl
from clickmart.session import checkpoint_dataframe
from clickmart.sources.storage import Storage, is_own
from clickmart.sources.tables import write_parquet

_PREFIX = "batch="
# Holds markers for batches whose folders were replaced. For a stream, only the latest is marked.
_COMPACTED_BATCHES = "_absorbed"
_STREAM_BATCH = re.compile(r"([0-9a-f-]{36})-\d{10}")


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    return spark.range(0).selectExpr(*columns).filter("false")


def _batch_source(batch: str) -> str:
    """Return a batch's stream ID, or its name if it has none. Stream batches arrive in order."""
    match = _STREAM_BATCH.fullmatch(batch)
    return match[1] if match else batch


class Folder(NamedTuple):
    """File statistics for one batch and partition. ``name`` is relative to the table root."""

    name: str
    batch: str
    part: int | None
    files: int
    total_bytes: int


class AppendTable:
    """A table that is appended to in batches and is directly readable by any Parquet reader.

    Maintenance jobs can replace its folders. ``part`` is the value of the integer partition column
    ``partition_by``; an unpartitioned table has the single partition None.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._storage = Storage(spark, path)

    def create(self) -> None:
        """Create the table's folder if it is missing, so that a stream can watch it."""
        self._storage.create(self.path)

    def holds(self, batch: str) -> bool:
        """Return whether a batch has been committed, even if its rows have since been replaced."""
        self._storage.settle(self.path)
        markers = self._storage.names_in(f"{self.path}/{_COMPACTED_BATCHES}")
        is_compacted = any(
            _batch_source(name) == _batch_source(batch) and name >= batch
            for name in markers
        )
        return is_compacted or self._storage.exists(self._folder(batch))

    def batches(self) -> list[str]:
        """Return the sorted names of the stored batches."""
        names = self._storage.names_in(self.path)
        return [
            name.removeprefix(_PREFIX) for name in names if name.startswith(_PREFIX)
        ]

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` as the named batch, unless that batch is already committed."""
        if not self.holds(batch):
            with self.staged(df, batch) as commit:
                commit()

    @contextmanager
    def staged(self, df: DataFrame, batch: str) -> Iterator[Callable[[], None]]:
        """Write a batch to a staging folder and yield a callback that commits it by renaming."""
        with self._storage.pending(self.path) as staging_dir:
            write_parquet(self._typed(df), staging_dir, self._partition_by)
            yield lambda: self._storage.rename(staging_dir, self._folder(batch))

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the named batches."""
        return self._read(
            None if batches is None else [_PREFIX + batch for batch in batches]
        )

    def read_folders(self, folders: Iterable[Folder]) -> DataFrame:
        """Read the given folders without listing or opening any others."""
        return self._read([folder.name for folder in folders])

    @property
    def part(self) -> Column:
        """The column expression for a row's partition value."""
        value = col(self._partition_by) if self._partition_by else lit(None)
        return value.cast("long").alias("part")

    def files(self) -> DataFrame:
        """Return the ``folder``, ``batch``, ``part`` and ``length`` of each data file."""
        self.create()
        self._storage.settle(self.path)
        listing = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        pattern = f"/({_PREFIX}([^/]+)(?:/{self._partition_by}=([^/]+))?)/[^/]+$"
        fields = enumerate(["folder", "batch", "part"], start=1)
        columns = (
            regexp_extract("path", pattern, group).alias(name) for group, name in fields
        )
        return listing.select(*columns, "length").withColumn(
            "part", col("part").try_cast("long")
        )

    def folders(self) -> list[Folder]:
        """Return the folders that contain data, sorted by name."""
        stats = (
            self.files()
            .groupBy("folder", "batch", "part")
            .agg(count("*"), F.sum("length"))
        )
        folders = sorted(Folder(*row) for row in stats.collect())
        if not all(folder.name for folder in folders):
            raise ValueError(f"{self.path} has files that are not in a batch folder")
        return folders

    def replace(
        self, old: Collection[Folder], df: DataFrame, batch: str | None = None
    ) -> None:
        """Replace the ``old`` folders with ``df`` in a single crash-safe commit.

        ``df`` is written without repartitioning. Replaced batches still count as committed.
        """
        retained_batches = {
            folder.batch for folder in set(self.folders()).difference(old)
        }
        replaced_batches = {folder.batch for folder in old} - retained_batches
        self._note_absorbed(replaced_batches)
        old_names = [_PREFIX + name for name in replaced_batches]
        old_names += [folder.name for folder in old if folder.batch in retained_batches]
        new_name = _PREFIX + (batch or f"rewritten-{uuid.uuid4().hex}")
        with self._storage.replacing(self.path, old_names, new_name) as staging_dir:
            self._typed(df).write.parquet(staging_dir, partitionBy=self._partition_by)

    def withdraw(self, keep: Container[str]) -> list[str]:
        """Roll back batches not in ``keep``. Skip those from other runs and return their paths."""
        candidates = [
            self._folder(batch) for batch in self.batches() if batch not in keep
        ]
        skipped = [folder for folder in candidates if not is_own(folder)]
        for folder in filter(is_own, candidates):
            self._storage.remove(folder)
        return skipped

    def _read(self, names: list[str] | None) -> DataFrame:
        self._storage.settle(self.path)
        paths = (
            [self.path] if names is None else [f"{self.path}/{name}" for name in names]
        )
        if not paths or not self._storage.exists(self.path):
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema))
        if names is not None:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema)

    def _note_absorbed(self, batches: Iterable[str]) -> None:
        for latest in {
            _batch_source(batch): batch for batch in sorted(batches)
        }.values():
            self._storage.create(f"{self.path}/{_COMPACTED_BATCHES}/{latest}")

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.schema.items())
        )

    def _folder(self, batch: str) -> str:
        return f"{self.path}/{_PREFIX}{batch}"


class InsertOnlyTable(AppendTable):
    """An append-only table that skips rows whose key already exists.

    A stream adds a folder with every batch. To avoid scanning them all on each write, the existing
    keys are consolidated into one checkpoint after every ``gather_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        gather_every: int = 30,
    ):
        super().__init__(spark, path, schema)
        self._key = [key]
        self._gather_every = gather_every
        self._gathered: DataFrame | None = None
        self._published: list[str] = []

    @contextmanager
    def staged(self, df: DataFrame, batch: str) -> Iterator[Callable[[], None]]:
        # Semi-join with the batch first to avoid shuffling the stored keys when the batch is small.
        existing_keys = lookup(
            self._stored_keys(), df.select(self._key), self._key, "left_semi"
        )
        with super().staged(
            lookup(df, existing_keys, self._key, "left_anti"), batch
        ) as commit:

            def commit_and_record() -> None:
                commit()
                self._published.append(batch)

            yield commit_and_record

    def replace(
        self, old: Collection[Folder], df: DataFrame, batch: str | None = None
    ) -> None:
        self._gathered, self._published = None, []
        super().replace(old, df, batch)

    def _stored_keys(self) -> DataFrame:
        if self._gathered is None:
            self._gathered = self.read().select(self._key)
        keys = self._gathered.union(self.read(self._published).select(self._key))
        if len(self._published) >= self._gather_every:
            keys = checkpoint_dataframe(
                keys.coalesce(self.spark.sparkContext.defaultParallelism)
            )
            self._gathered, self._published = keys, []
        return keys
