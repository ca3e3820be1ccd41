"""The navigation graph of visitor transitions between product pages."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lag, trim

from clickmart.operators.communities import detect_communities
from clickmart.operators.events import product_events, product_views
from clickmart.operators.graph import nearest_sources, page_rank
from clickmart.operators.joins import shuffled_lookup
from clickmart.operators.ranking import with_share
from clickmart.operators.sessions import SESSION_GAP
from clickmart.operators.timeline import with_bounded_window
from clickmart.schemas import PRODUCT_VIEW
from clickmart.sources.tables import read_table


def count_product_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``moves``) from ``src`` to another product ``dst`` within 30 minutes."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"src": lag("dst").over(window), "left_at": lag("at").over(window)}

    views = product_events(events, PRODUCT_VIEW).selectExpr(
        "device_id", "at", "product_id AS dst"
    )
    return (
        with_bounded_window(
            views.distinct(), ["device_id"], lag_columns, SESSION_GAP, ["at", "dst"]
        )
        .filter(f"src != dst AND at - left_at <= {SESSION_GAP}")
        .groupBy("src", "dst")
        .agg(count("*").alias("moves"))
    )


def _compute_transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    transitions = count_product_transitions(read_table(spark, data_dir, "raw_events"))
    return with_share(transitions, ["src"], "moves", "probability")


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts and probabilities between product pages."""
    renames = {"src": "from_product", "dst": "to_product"}
    return _compute_transition_probabilities(spark, data_dir).withColumnsRenamed(
        renames
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the navigation graph, accurate to within 0.1%."""
    return page_rank(
        _compute_transition_probabilities(spark, data_dir)
    ).withColumnRenamed("node", "product_id")


def compute_click_depths(events: DataFrame) -> DataFrame:
    """Return each viewed product's minimum hops from a landing product, or null if unreachable."""
    products = (
        product_views(events)
        .groupBy(col("product_id").alias("node"))
        .agg(bool_or(trim("utm_source") != "").alias("is_landing"))
    )
    depths = nearest_sources(
        count_product_transitions(events), products.filter("is_landing")
    )
    return products.join(depths, "node", "left").selectExpr(
        "node AS product_id", "depth", "origin AS nearest_landing"
    )


def product_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's click depth from campaign landing pages over observed transitions."""
    return compute_click_depths(read_table(spark, data_dir, "raw_events"))


def detect_product_communities(events: DataFrame) -> DataFrame:
    """Return each product's community ID (the minimum member product ID) and community size."""
    members = detect_communities(
        count_product_transitions(events).withColumnRenamed("moves", "weight")
    )
    communities = members.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    return shuffled_lookup(members, communities, ["community"]).selectExpr(
        "node AS product_id", "community_id", "community_size"
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities such that most page transitions stay within a community."""
    return detect_product_communities(read_table(spark, data_dir, "raw_events"))
