"""Removal effects for Markov chain attribution over observed journeys.

A channel's removal effect is the fraction of the chain's purchases that pass through it. Each
such path has exactly one last exit from the channel. The effect is therefore the channel's observed
departures, times its *escape probability* of purchasing without returning, over total purchases.

With Q the transition matrix between channels, that probability follows from the inverse of I - Q.
The executors invert it by block Gauss-Jordan elimination on square tiles, in one pass per row of
tiles. This is a direct method, so cycles cost nothing extra. The matrix only includes channels with
transitions both from and to other channels; the long tail of tags that only start or end a journey
cannot be revisited, and is computed with a single join.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    when,
)

from clickmart.operators.joins import lookup, union_all
from clickmart.session import materialize, materialize_with_metrics, release

# Channel names are lowercase, so they cannot collide with these states.
START, BUY, LEAVE = "START", "BUY", "LEAVE"


def removal_effects(
    transition_counts: DataFrame, tile_channels: int = 512
) -> DataFrame:
    """Compute the ``removal_effect`` of each ``channel``, or null if no journey ends in a purchase.

    ``transition_counts`` has the number of ``steps`` from each ``state`` to each ``next_state``.
    Channels are hashed into blocks of about ``tile_channels``, which affects task size but not the
    result.
    """
    # Neither self-transitions nor transitions out of START affect the result.
    transitions, metrics = materialize_with_metrics(
        transition_counts.filter("state != next_state"),
        "chain",
        purchases=F.sum(when(col("next_state") == BUY, col("steps"))),
    )
    transitions = transitions.filter(col("state") != START)
    to_channel = ~col("next_state").isin(BUY, LEAVE)
    incoming = transitions.filter(to_channel).selectExpr(
        "next_state AS state", "true AS entered"
    )
    flagged = union_all(
        [transitions.withColumn("leads_on", to_channel), incoming]
    ).fillna(False)
    flags = (bool_or(name).alias(name) for name in ("leads_on", "entered"))
    channels = flagged.groupBy("state").agg(F.sum("steps").alias("departures"), *flags)
    transition_probs = lookup(transitions, channels, ["state"]).withColumn(
        "chance", expr("steps / departures")
    )
    transition_probs = materialize(transition_probs, "chances")

    buy_state = transitions.sparkSession.sql(f"SELECT '{BUY}' AS state, 1D AS buys")
    terminal = buy_state.union(
        _one_step_purchase_probability(
            transition_probs.filter("NOT leads_on"), buy_state
        )
    )
    interior = transition_probs.filter("leads_on AND entered")
    solved = materialize(
        _solve_absorbing_chain(
            interior, _one_step_purchase_probability(interior, terminal), tile_channels
        ),
        "solved",
    )
    boundary = _one_step_purchase_probability(
        transition_probs.filter("NOT (leads_on AND entered)"),
        union_all([terminal, solved]),
    )

    escape_prob = col("buys") / coalesce("visits", lit(1))
    effect = col("departures") * escape_prob / lit(metrics["purchases"]).cast("double")
    effects = union_all([solved, boundary]).join(channels, "state")
    return effects.select(col("state").alias("channel"), effect.alias("removal_effect"))


def _one_step_purchase_probability(
    transition_probs: DataFrame, known_probs: DataFrame
) -> DataFrame:
    """Compute each state's purchase probability (``buys``) via next states in ``known_probs``."""
    joined = lookup(
        transition_probs,
        known_probs.selectExpr("state AS next_state", "buys"),
        ["next_state"],
    )
    return joined.groupBy("state").agg(expr("coalesce(sum(chance * buys), 0D) AS buys"))


def _solve_absorbing_chain(
    transition_probs: DataFrame, direct_probs: DataFrame, tile_channels: int
) -> DataFrame:
    """Solve for each state's purchase probability (``buys``) and expected ``visits`` to itself."""
    direct_probs, metrics = materialize_with_metrics(
        direct_probs, "linking", channels=count("*")
    )
    num_blocks = max(1, math.ceil(metrics["channels"] / tile_channels))
    row_index = row_number().over(Window.partitionBy("i").orderBy("state")) - 1
    indexed_states, metrics = materialize_with_metrics(
        direct_probs.withColumn("i", pmod(F.hash("state"), lit(num_blocks))).withColumn(
            "row", row_index
        ),
        "slots",
        side=F.max("row") + 1,
    )
    tile_size = metrics["side"] or 1
    tiles = materialize(
        _build_linear_system(transition_probs, indexed_states, num_blocks, tile_size),
        "tiles",
    )
    for pivot in range(num_blocks):
        tiles, previous = (
            materialize(_eliminate_pivot(tiles, pivot, tile_size), "tiles"),
            tiles,
        )
        release(previous)
    return (
        indexed_states.drop("buys")
        .join(_extract_solution(tiles, num_blocks, tile_size), ["i", "row"])
        .drop("i", "row")
    )


def _build_linear_system(
    transition_probs: DataFrame,
    indexed_states: DataFrame,
    num_blocks: int,
    tile_size: int,
) -> DataFrame:
    """Build each ``tile`` (i, j) of I - Q, with direct purchase probabilities as a last column."""
    targets = indexed_states.selectExpr(
        "state AS next_state", "i AS j", "row AS column"
    )
    q_entries = lookup(
        lookup(transition_probs, indexed_states, ["state"]),
        targets,
        ["next_state"],
        "inner",
    )
    grid = transition_probs.sparkSession.range(num_blocks, numPartitions=1)
    entries = [
        q_entries.selectExpr("i", "j", "row", "column", "-chance AS value"),
        indexed_states.selectExpr("i", f"{num_blocks} AS j", "row", "buys AS value"),
        grid.selectExpr("int(id) AS i", f"explode(sequence(0, {num_blocks})) AS j"),
    ]

    def build_dense_tile(key: tuple, entries: pa.Table) -> pa.Table:
        i, j = (index.as_py() for index in key)
        tile = (
            np.eye(tile_size)
            if i == j
            else np.zeros((tile_size, 1 if j == num_blocks else tile_size))
        )
        rows, columns, values = (
            entries[name].to_numpy() for name in ("row", "column", "value")
        )
        np.add.at(tile, (rows, columns), values)
        return pa.table({"i": [key[0]], "j": [key[1]], "tile": [tile.tobytes()]})

    grouped = union_all(entries).fillna(0).groupBy("i", "j")
    return grouped.applyInArrow(build_dense_tile, "i int, j int, tile binary")


def _eliminate_pivot(tiles: DataFrame, pivot: int, tile_size: int) -> DataFrame:
    """Run one step of in-place Gauss-Jordan inversion.

    The pivot column supplies the elimination factors and is reset to the matching column of I.
    """
    in_pivot_row = col("i") == pivot
    in_pivot_column = col("j") == pivot
    factors = tiles.filter(in_pivot_column).selectExpr("i", "tile AS factor")
    matrix = tiles.withColumn("tile", when(~in_pivot_column, col("tile")))
    matrix = lookup(matrix, factors, ["i"], "inner")

    def normalize(tile: np.ndarray | None, factor: np.ndarray) -> np.ndarray:
        return np.linalg.solve(factor, np.eye(tile_size) if tile is None else tile)

    def eliminate(
        tile: np.ndarray | None, factor: np.ndarray, pivot_row_tile: np.ndarray
    ) -> np.ndarray:
        return (0 if tile is None else tile) - factor @ pivot_row_tile

    pivot_row = matrix.filter(in_pivot_row).select(
        "i", "j", _apply_to_tiles(normalize, tile_size, "tile", "factor")
    )
    other_rows = lookup(
        matrix.filter(~in_pivot_row),
        pivot_row.selectExpr("j", "tile AS leading"),
        ["j"],
        "inner",
    )
    updated = _apply_to_tiles(eliminate, tile_size, "tile", "factor", "leading")
    return pivot_row.union(other_rows.select("i", "j", updated))


def _apply_to_tiles(
    operation: Callable[..., np.ndarray], tile_size: int, *tile_cols: str
) -> Column:
    """Apply a matrix operation to each row's ``tile_cols`` and return the result as ``tile``."""

    @arrow_udf("binary")
    def apply_operation(operands: pa.Array) -> pa.Array:
        matrices = (
            [
                tile and np.frombuffer(tile).reshape(tile_size, -1)
                for tile in row.as_py()
            ]
            for row in operands
        )
        return pa.array([operation(*args).tobytes() for args in matrices], pa.binary())

    return apply_operation(array(*tile_cols)).alias("tile")


def _extract_solution(
    inverted: DataFrame, num_blocks: int, tile_size: int
) -> DataFrame:
    """Extract the diagonal of the inverse and the solution column, one record per matrix row."""

    def unpack_tiles(key: tuple, tile_pair: pa.Table) -> pa.Table:
        diagonal_tile, purchase_probs = map(
            np.frombuffer, tile_pair.sort_by("j")["tile"].to_pylist()
        )
        visits = diagonal_tile.reshape(tile_size, tile_size).diagonal().copy()
        rows = np.arange(tile_size, dtype=np.int32)
        return pa.table(
            {
                "i": pa.repeat(key[0], tile_size),
                "row": rows,
                "buys": purchase_probs,
                "visits": visits,
            }
        )

    solution_tiles = inverted.filter(f"j IN (i, {num_blocks})")
    return solution_tiles.groupBy("i").applyInArrow(
        unpack_tiles, "i int, row int, buys double, visits double"
    )
