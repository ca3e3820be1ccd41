"""Aggregates maintained incrementally in a table, one batch at a time.

Events must be counted even if they arrive weeks late or have clock skew. Without a watermark, a
streaming aggregation would keep every window in the state store forever. Instead, the result table
holds the state: each batch is aggregated separately and merged with only the matching stored rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from clickmart.operators.pruning import batch_range_filter
from clickmart.schemas import Schema
from clickmart.session import cached
from clickmart.sources.upserts import UpsertTable


@dataclass(frozen=True)
class IncrementalAggregate:
    """Integer ``measures`` grouped by ``keys``, each with an aggregate function such as ``F.sum``.

    The first key is a timestamp or a day number, so reads are pruned to the days in the batch.
    """

    keys: Schema
    measures: Mapping[str, Callable[[str], Column]]

    def table(self, spark: SparkSession, path: str) -> UpsertTable:
        """Return the table that stores this aggregate."""
        schema = {**self.keys, **dict.fromkeys(self.measures, "bigint")}
        return UpsertTable(spark, path, schema, list(self.keys))

    def add(self, table: UpsertTable, df: DataFrame, batch_id: str) -> None:
        """Aggregate the measures in ``df`` by key and merge into ``table``, once per batch ID."""
        if table.holds(batch_id):
            return
        with cached(self._combined(df)) as updates:
            existing = table.read(
                updates.select(table.keys), batch_range_filter(updates, table.keys[0])
            )
            table.upsert(self._combined(existing.unionByName(updates)), batch_id)

    def _combined(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)
