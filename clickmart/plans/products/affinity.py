"""Product affinity from co-views by the same device. Counts are exact and cover all devices."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from clickmart.functions.text import is_non_empty
from clickmart.functions.times import utc_date
from clickmart.operators.baskets import MAX_SMALL_BASKET_SIZE, Baskets
from clickmart.operators.events import product_events, product_views
from clickmart.operators.joins import lookup
from clickmart.operators.ranking import top_per_group
from clickmart.schemas import PRODUCT_VIEW
from clickmart.session import materialize
from clickmart.sources.tables import read_table

_SYMMETRIC_PAIRS_EXPR = (
    "inline(array(struct(a AS this, b AS other), struct(b AS this, a AS other)))"
)


def _build_view_baskets(events: DataFrame) -> DataFrame:
    views = product_views(events).filter(is_non_empty("device_id"))
    return views.selectExpr("device_id AS basket", "product_id AS id")


def also_viewed(
    events: DataFrame, size: int = 10, small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return each product's top co-viewed products by shared device count (minimum two)."""
    pairs = Baskets.of(_build_view_baskets(events), 2, small_size).closest_pairs(size)
    co_views = (
        pairs.filter("shared >= 2")
        .selectExpr(_SYMMETRIC_PAIRS_EXPR, "shared")
        .selectExpr(
            "this.id AS product_id",
            "other.id AS other_product_id",
            "shared AS shared_devices",
            "shared / sqrt(double(this.support) * other.support) AS cosine",
        )
    )
    order_by = [desc("shared_devices"), "other_product_id"]
    return top_per_group(co_views, ["product_id"], order_by, size).select(
        "product_id", "position", "other_product_id", "shared_devices", "cosine"
    )


def product_coviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an 'also viewed' list of up to ten products for each product."""
    return also_viewed(read_table(spark, data_dir, "raw_events"))


def similar_audiences(
    events: DataFrame,
    min_jaccard: Fraction = Fraction(3, 10),
    min_devices: int = 5,
    small_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return product pairs whose device sets have a Jaccard similarity >= ``min_jaccard``."""

    def min_overlap(ratio: Fraction) -> Column:
        return col("item.support") * ratio.numerator / ratio.denominator

    # A pair's overlap must cover min_jaccard of the larger audience and more of the smaller one.
    pairs = Baskets.of(
        _build_view_baskets(events), min_devices, small_size
    ).frequent_pairs(
        a_needs=min_overlap(2 * min_jaccard / (1 + min_jaccard)),
        b_needs=min_overlap(min_jaccard),
    )
    overlap = col("shared")
    union = expr("a.support + b.support - shared")
    return pairs.filter(
        overlap * min_jaccard.denominator >= union * min_jaccard.numerator
    ).select(
        least("a.id", "b.id").alias("product_a"),
        greatest("a.id", "b.id").alias("product_b"),
        (overlap / union).alias("jaccard"),
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs viewed by similar sets of devices, with no false negatives."""
    return similar_audiences(read_table(spark, data_dir, "raw_events"))


def view_rules(
    events: DataFrame,
    min_baskets: int = 5,
    min_confidence: float = 0.25,
    small_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Mine association rules with one or two antecedents from each device's daily view baskets.

    Frequent itemsets are built level-wise: single products, then pairs, then triples. MLlib's
    FP-growth cannot cap the itemset size at three, so a bot that views the same n products every
    day would make it enumerate 2 ** n itemsets.
    """
    basket_key = struct("device_id", utc_date(col("event_time")).alias("day"))
    basket_items = product_events(events, PRODUCT_VIEW).select(
        basket_key.alias("basket"), col("product_id").alias("id")
    )
    baskets = Baskets.of(basket_items, min_baskets, small_size)
    min_support = lit(min_baskets)
    is_frequent = col("shared") >= min_baskets
    pairs = materialize(
        baskets.frequent_pairs(min_support, min_support).filter(is_frequent), "pairs"
    )
    rules = _build_pair_rules(pairs).unionByName(
        _build_triple_rules(baskets.triples(pairs).filter(is_frequent), pairs)
    )
    confidence = col("baskets") / col("given_baskets")
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    return rules.filter(confidence >= min_confidence).select(
        "given_1",
        "given_2",
        col("outcome.id").alias("then_product"),
        "baskets",
        confidence.alias("confidence"),
        (confidence * total_baskets / col("outcome.support")).alias("lift"),
    )


def _build_pair_rules(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(_SYMMETRIC_PAIRS_EXPR, "shared").selectExpr(
        "this.id AS given_1",
        "CAST(NULL AS string) AS given_2",
        "other AS outcome",
        "shared AS baskets",
        "this.support AS given_baskets",
    )


def _build_triple_rules(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    rules_expr = "stack(3, a, b, c, a, c, b, b, c, a) AS (a, b, outcome)"
    rules = triples.selectExpr(rules_expr, "shared AS baskets")
    return lookup(rules, pairs, ["a", "b"], "inner").selectExpr(
        "least(a.id, b.id) AS given_1",
        "greatest(a.id, b.id) AS given_2",
        "outcome",
        "baskets",
        "shared AS given_baskets",
    )


def product_view_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between products viewed by the same device on the same day."""
    return view_rules(read_table(spark, data_dir, "raw_events"))
