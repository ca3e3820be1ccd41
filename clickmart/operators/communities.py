"""Community detection by the Louvain method (Blondel et al., 2008), as joins and aggregates.

Nodes move to the neighbouring community that raises modularity most. Communities then become the
nodes of a smaller graph, and the process repeats. Every choice is made by hashes and whole-number
weights, so the same graph always gives the same communities. Every table grows with the graph and
changes with each sweep, so none is broadcast.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from clickmart.operators.joins import shuffled_lookup, union_all
from clickmart.session import materialize, materialize_with_metrics, release


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """The ``community`` of each ``node``, for undirected edges with an integer ``weight``.

    A level ends with the first sweep that raises the modularity by less than ``min_gain``, and the
    search with the first such level. Meanwhile nodes go by 64-bit hashes of their ids.
    """
    both_ways = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    both_ways = materialize(both_ways, "edges")
    numbered = both_ways.withColumns({end: xxhash64(end) for end in ("src", "dst")})
    members = both_ways.selectExpr(
        "src AS node", "xxhash64(src) AS community"
    ).distinct()
    finer = []
    for level in count():
        graph, nodes, total = _initialize_level(numbered)
        release(*finer)
        finer = [graph]
        if not total:
            break
        merged, gain = _optimize_modularity(graph, nodes, total, min_gain, level)
        members = _map_nodes_to_communities(members, "community", merged)
        if gain < min_gain or not gain:
            break
        numbered = _map_nodes_to_communities(
            _map_nodes_to_communities(graph, "src", merged), "dst", merged
        )
    return members


def _map_nodes_to_communities(
    rows: DataFrame, name: str, merged: DataFrame
) -> DataFrame:
    """Replace the nodes in one column by their communities."""
    joined = shuffled_lookup(rows, merged.toDF(name, "_merged"), [name])
    return joined.drop(name).withColumnRenamed("_merged", name)


def _initialize_level(edges: DataFrame) -> tuple[DataFrame, DataFrame, int | None]:
    """Store a graph; also return its nodes, each a community of its own, and its total weight."""
    summed = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    graph, found = materialize_with_metrics(summed, "graph", total=F.sum("weight"))
    nodes = graph.groupBy("src").agg(F.sum("weight").alias("degree"))
    return (
        graph,
        nodes.selectExpr("src AS node", "src AS community", "degree"),
        found["total"],
    )


def _optimize_modularity(
    graph: DataFrame, nodes: DataFrame, total: int, min_gain: float, level: int
) -> tuple[DataFrame, float]:
    """Sweep while that pays. Returns the best communities seen and their gain in modularity.

    A sweep also measures the communities that it starts from, so measuring costs no further job.
    """
    best, scores = nodes, []
    for sweep in count():
        moved, sums = materialize_with_metrics(
            _move_nodes(graph, nodes, total, f"{level}-{sweep}"),
            "moves",
            inside=F.sum("home_pull"),
            squares=F.sum(col("degree").cast("decimal(19)") * col("home_volume")),
        )
        # Loops are inside every community alike, so gains do not depend on them.
        score = (sums["inside"] * total - int(sums["squares"])) / total**2
        gain = score - scores[-1] if scores else min_gain
        if scores and gain > 0:
            release(best)
            best = nodes
        scores.append(score)
        if gain < min_gain or gain <= 0:
            release(moved)
            return best.select("node", "community"), max(scores) - scores[0]
        nodes = moved


def _move_nodes(graph: DataFrame, nodes: DataFrame, total: int, salt: str) -> DataFrame:
    """Move all nodes at once, but for a changing quarter that stays so that swaps die out."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    # Joining the volumes to the nodes saves a shuffle of the far more numerous choices.
    placed = shuffled_lookup(nodes.select("node", "community"), volumes, ["community"])
    neighbours = placed.withColumnRenamed("node", "dst")
    pulls = shuffled_lookup(graph.filter("src != dst"), neighbours, ["dst"])
    choices = (
        union_all(
            [
                pulls.selectExpr("src AS node", "community", "volume", "weight"),
                placed.selectExpr("node", "community", "volume", "0L AS weight"),
            ]
        )
        .groupBy("node", "community", "volume")
        .agg(F.sum("weight").alias("pull"))
    )
    homes = nodes.selectExpr("node", "community AS home", "degree")
    choices = shuffled_lookup(choices, homes, ["node"])

    stays = col("community") == col("home")
    degree = col("degree")
    others = col("volume") - when(stays, degree).otherwise(0)
    gain = col("pull") - degree * (others / total)
    may_move = pmod(xxhash64("node", lit(salt)), lit(4)) > 0
    at_home = (
        F.max(when(stays, col(n))).alias(f"home_{n}") for n in ("pull", "volume")
    )
    best = F.max(struct(gain, stays, "community"))["community"].alias("community")
    return (
        choices.filter(stays | may_move).groupBy("node", "degree").agg(best, *at_home)
    )
