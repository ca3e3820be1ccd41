"""Graph algorithms on edge tables with the columns ``src`` and ``dst``.

Each pass runs a few joins and aggregations and materializes the result to shared storage, so
lineage stays short and a lost executor costs at most part of one pass. Neighbours are always
aggregated, never collected into lists, so high-degree nodes are safe. Every loop runs to
convergence.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, lit

from clickmart.operators.joins import lookup, union_all
from clickmart.session import materialize, materialize_with_metrics, release

# Compact BFS levels into one table at this interval so that query plans do not grow with depth.
_LEVELS_PER_TABLE = 16

# PageRank iterations within a pass reuse one shuffle of the edges.
_STEPS_PER_PASS = 6
_EXTRAPOLATED_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, which itself has no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which needs only about log n passes even on long chains.
    """
    links = edges.selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
    links = materialize(links.filter("high != low").distinct(), "components")
    while not _is_star_forest(links):
        links, previous = (
            materialize(_small_star(_large_star(links)), "components"),
            links,
        )
        release(previous)
    return links.selectExpr("high AS node", "low AS component")


def _is_star_forest(links: DataFrame) -> bool:
    """Check, in a single shuffle, that every node with a smaller neighbour has no other edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (F.count("*") > 1)).alias("open")
    )
    return not node_status.filter("open").count()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    rewired = lookup(links, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )
    return rewired.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup(links, _min_neighbours(links), ["high"])
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from the ``node`` column of ``sources``.

    Returns each reachable ``node`` with its ``depth`` and the smallest ``origin`` at that distance.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    frontier = sources.selectExpr("node", "0 AS depth", "node AS origin")
    levels = []
    while True:
        frontier, metrics = materialize_with_metrics(
            frontier, "level", nodes=F.count("*")
        )
        levels.append(frontier)
        visited = union_all(levels)
        if not metrics["nodes"]:
            return visited
        if len(levels) == _LEVELS_PER_TABLE:
            levels = [materialize(visited, "reached")]
        frontier = (
            lookup(edges, frontier.withColumnRenamed("node", "src"), ["src"], "inner")
            .groupBy(col("dst").alias("node"), (col("depth") + 1).alias("depth"))
            .agg(F.min("origin").alias("origin"))
            .join(visited, "node", "left_anti")
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node``. Edge ``probability`` must sum to 1 per source.

    Scores are proportional to the solution of ``x = c + damping * inflow(x)`` for any constant
    ``c``, which handles dangling nodes. A vector whose ``x - damping * inflow(x)`` varies by less
    than ``tolerance`` between nodes is within that relative error at every node, so that is the
    convergence criterion.
    """
    # A zero-weight self-loop gives every source an incoming edge, so no iteration drops a node.
    with_self_loops = (
        f"stack(2, dst, {damping}D * probability, src, 0.0D) AS (dst, weight)"
    )
    edges = materialize(edges.selectExpr("src", with_self_loops).distinct(), "edges")
    scores = edges.selectExpr("dst AS src", "1.0D AS score").distinct()
    teleport = 1 - damping
    for pass_number in count(1):
        new_scores, metrics = _run_power_iterations(scores, edges, teleport)
        if metrics["total"] is None or metrics["most"] <= metrics["least"] * (
            1 + tolerance
        ):
            break
        if pass_number == _EXTRAPOLATED_PASS:
            scores = _extrapolate_scores(scores, new_scores, damping**_STEPS_PER_PASS)
        else:
            release(scores)
            scores, teleport = new_scores, metrics["mean"]
    normalized_score = col("score") / lit(metrics["total"]).cast("double")
    return new_scores.select(col("src").alias("node"), normalized_score.alias("score"))


def _run_power_iterations(
    scores: DataFrame, edges: DataFrame, teleport: float
) -> tuple[DataFrame, dict]:
    """Run one pass of power iterations.

    Returns the scores and metrics on the per-node teleport constant implied by the last iteration.
    """
    score = (F.sum(col("score") * col("weight")) + teleport).alias("score")
    target = col("dst").alias("src")
    for _ in range(_STEPS_PER_PASS):
        previous = scores
        scores = lookup(edges, scores, ["src"], "inner").groupBy(target).agg(score)
    implied_teleport = col("before") - col("score") + teleport
    return materialize_with_metrics(
        lookup(scores, previous.withColumnRenamed("score", "before"), ["src"]),
        "scores",
        least=F.min(implied_teleport),
        most=F.max(implied_teleport),
        mean=avg(implied_teleport),
        total=F.sum("score"),
    )


def _extrapolate_scores(
    previous: DataFrame, current: DataFrame, decay: float
) -> DataFrame:
    """Remove the slowest-decaying error term, which shrank by exactly ``decay`` between the inputs.

    This is the power extrapolation of Haveliwala et al. (2003).
    """
    joined = current.join(previous.withColumnRenamed("score", "earlier"), "src")
    extrapolated = (col("score") - decay * col("earlier")) / (1 - decay)
    return joined.select("src", extrapolated.alias("score"))
