"""Merge-on-read upserts for plain Parquet, which does not support MERGE."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, unix_micros

from clickmart.operators.joins import lookup
from clickmart.operators.pruning import micros_of
from clickmart.schemas import Schema
from clickmart.sources.folders import AppendTable

log = logging.getLogger(__name__)


class _Layer(NamedTuple):
    """An ``UpsertTable`` directory, identified by its version range and latest batch ID."""

    first: int
    last: int
    batch: str

    @classmethod
    def parse(cls, name: str) -> "_Layer":
        last, first, batch_id = name.split("-", 2)
        return cls(int(first), int(last), batch_id)

    @property
    def name(self) -> str:
        return f"{self.last:012d}-{self.first:012d}-{self.batch}"


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch appends only its changed rows, and ``read`` returns the latest version of each key.
    Compaction is tiered: every 16th write merges the previous 15, every 256th the previous 255,
    and so on. This keeps both the directories per read and write amplification low. Files are
    sorted by key, so a filter on the first key column can skip most of the data.
    """

    fan_in = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        self.schema = schema
        self.keys = list(keys)
        self._times = [name for name, dtype in schema.items() if dtype == "timestamp"]
        metadata_schema = dict.fromkeys(
            [*map(micros_of, self._times), "_write"], "bigint"
        )
        self._log = AppendTable(
            spark, path, {**schema, **metadata_schema, "_gone": "boolean"}
        )

    def holds(self, batch_id: str) -> bool:
        """Return whether a recent batch was applied. Streams only replay their latest batch."""
        return any(layer.batch == batch_id for layer in self._layers())

    def is_new(self) -> bool:
        """Return True if the table has never been written to."""
        return not self._layers()

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` and filtered by ``where``.

        Both filters are applied before deduplication to avoid shuffling the rest of the table.
        ``matching`` must therefore contain only key columns, and if ``where`` matches one version
        of a key, it must also match all later versions.
        """
        layers = self._live_layers()
        df = self._rows_of(layers)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = lookup(df, matching, matching.columns, "left_semi")
        return self._current(df if len(layers) < 2 else self._newest(df))

    def written_by(self, batch_id: str) -> DataFrame:
        """Return the rows inserted or updated by a recent batch."""
        (layer,) = (layer for layer in self._layers() if layer.batch == batch_id)
        return self._current(self._rows_of([layer]).filter(col("_write") == layer.last))

    def upsert(self, df: DataFrame, batch_id: str, gone: str = "false") -> None:
        """Upsert one row per key. Rows matching the SQL predicate ``gone`` delete their key."""
        if self.holds(batch_id):
            return
        layers = self._live_layers()
        version, span = _next_number(layers), 1
        while version % (span * self.fan_in) == 0:
            span *= self.fan_in
        to_compact = [layer for layer in layers if layer.last > version - span]
        df = df.selectExpr(*self.schema, f"{version}L AS _write", f"{gone} AS _gone")
        if to_compact:
            df = self._newest(self._rows_of(to_compact).select(df.columns).union(df))
            # Readers of the layers superseded by the previous compaction have had time to finish.
            if stale := self._log.withdraw(keep=[layer.name for layer in layers]):
                log.warning(
                    "Earlier runs left folders that are no longer read: %s",
                    " ".join(stale),
                )
        self._write(
            df,
            _Layer(to_compact[0].first if to_compact else version, version, batch_id),
        )

    def _write(self, df: DataFrame, layer: _Layer) -> None:
        if layer.first == 1:
            df = df.filter("NOT _gone")
        df = df.withColumns(
            {micros_of(name): unix_micros(name) for name in self._times}
        )
        self._log.append(df.sortWithinPartitions(self.keys), layer.name)

    def _layers(self) -> list[_Layer]:
        return [_Layer.parse(name) for name in self._log.batches()]

    def _live_layers(self) -> list[_Layer]:
        """Return the layers not superseded by compaction, oldest first."""
        live = []
        for layer in reversed(self._layers()):
            if not live or layer.last < live[0].first:
                live.insert(0, layer)
        return live

    def _rows_of(self, layers: Sequence[_Layer]) -> DataFrame:
        return self._log.read([layer.name for layer in layers])

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = (
            name for name in (*self.schema, "_write", "_gone") if name not in self.keys
        )
        latest_values = (max_by(name, "_write").alias(name) for name in value_columns)
        return df.groupBy(self.keys).agg(*latest_values)

    def _current(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _gone").selectExpr(*self.schema)


def _next_number(layers: Sequence[_Layer]) -> int:
    return layers[-1].last + 1 if layers else 1
