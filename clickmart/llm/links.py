"""Count links and cluster near-duplicates without materializing the linked pairs.

Exact duplicates are represented by one *original*. Originals are compared in bounded *tiles*, and
each pair belongs to one tile. A tile emits one row per linked original, regardless of link count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from clickmart.operators.graph import connected_components
from clickmart.operators.joins import lookup

LINK_COUNTS_SCHEMA = "original bigint, links bigint, root bigint"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with union-find. ``roots`` and the result map each item to its set's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (compressed_roots := roots[roots])).any():
            roots = compressed_roots
    return roots


class LinkCounter:
    """Accumulate link counts for a tile with an ``original`` id and a ``copies`` count per row."""

    def __init__(self, tile: pa.Table):
        self._ids = tile["original"].to_numpy()
        self._copies = tile["copies"].to_numpy()
        self._links = np.zeros(len(tile), np.int64)
        self._roots = np.arange(len(tile))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between rows of the tile. Each must be added once, in either direction."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._roots = union_sets(self._roots, left, right)

    def table(self) -> pa.Table:
        """Return each linked original with its link count and union-find ``root``."""
        columns = {
            "original": self._ids,
            "links": self._links,
            "root": self._ids[self._roots],
        }
        return pa.table(columns).filter(self._links > 0)


def cluster_by_links(members_df: DataFrame, link_counts_df: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``n_links`` and ``least``, the minimum id in its component.

    ``members_df`` maps each member to its ``original`` and ``copies`` count; both may be null for a
    member with no exact duplicates. ``link_counts_df`` is the materialized output of all tiles.
    """
    components_df = connected_components(
        link_counts_df.selectExpr("original AS src", "root AS dst")
    )
    linked_df = (
        link_counts_df.groupBy("original")
        .agg(F.sum("links").alias("links"))
        .join(components_df.withColumnRenamed("node", "original"), "original", "left")
    )
    members_df = members_df.withColumn("original", coalesce("original", "member"))
    return lookup(members_df, linked_df, ["original"]).selectExpr(
        "member",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, original) AS least",
    )
