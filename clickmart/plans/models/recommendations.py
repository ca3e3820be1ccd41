"""Per-device product recommendations and product embeddings."""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    rint,
    sequence,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from clickmart.operators.events import product_events
from clickmart.operators.joins import lookup, salted_lookup, union_all
from clickmart.operators.neighbours import popularity, count_co_views
from clickmart.operators.ranking import top_per_group
from clickmart.plans.models.holdout import DEFAULT_CUTOFF, day_start_micros
from clickmart.schemas import PRODUCT_VIEW
from clickmart.session import materialize, materialize_with_metrics
from clickmart.sources.tables import read_table

# Pseudocount added to each product's audience to shrink the weights of rarely viewed products.
_PRIOR_AUDIENCE = 5

# Fallback score of the most popular product when a device's view history gives no signal.
_POPULARITY_SCORE = 1e-3

_PAIRS_PER_BLOCK = 1_000_000


def recommend(views: DataFrame, top_n: int = 10, num_neighbours: int = 20) -> DataFrame:
    """Recommend ``top_n`` unviewed products per device using item-based nearest neighbours.

    Each viewed product contributes a weight to its ``num_neighbours`` nearest neighbours: the
    fraction of its audience that co-viewed the neighbour. Popularity breaks ties and pads lists
    with too few candidates.
    """
    products = materialize(popularity(views), "popularity")
    neighbours = top_per_group(
        count_co_views(views),
        ["product_id"],
        [desc("devices"), "other_id"],
        num_neighbours,
    )
    ranks = products.selectExpr("product_id AS other_id", "rank")
    model = neighbours.join(products.drop("rank"), "product_id").join(ranks, "other_id")
    # Quantize to multiples of 2**-24 so that sums are exact and independent of aggregation order.
    weight = rint(2**24 * col("devices") / (col("audience") + _PRIOR_AUDIENCE)) / 2**24
    # Give each product a self-weight of -inf to exclude products the device has already viewed.
    weights = model.select("product_id", "rank", weight.alias("vote")).unionByName(
        products.select("product_id", "rank", lit(float("-inf")).alias("vote"))
    )

    viewed = views.select("device_id", "product_id").distinct()
    # If a device viewed k products, the k + top_n most popular include at least top_n unviewed.
    # Generate the ranks in chunks of 1000, since for a crawler they span the whole catalog.
    max_rank = col("count") + top_n
    chunk_starts = explode(sequence(lit(1), max_rank, lit(1000)))
    rank = explode(sequence("first", least(col("first") + 999, max_rank))).alias("rank")
    viewed_counts = viewed.groupBy("device_id").count()
    fallbacks = viewed_counts.withColumn("first", chunk_starts).select(
        "device_id", rank
    )
    candidates = union_all(
        [lookup(viewed, weights, ["product_id"], "inner"), fallbacks]
    )
    score = zeroifnull(F.sum("vote")) + _POPULARITY_SCORE / col("rank")
    scored = (
        candidates.groupBy("device_id", "rank")
        .agg(score.alias("score"))
        .filter("score > 0")
    )
    top_scored = top_per_group(scored, ["device_id"], [desc("score"), "rank"], top_n)
    top_scored = materialize(top_scored, "recommended")
    enriched = salted_lookup(
        top_scored, products, ["rank"], top_scored.groupBy("rank").count()
    )
    return enriched.dropna(subset="product_id").select(
        "device_id", "position", "product_id", "score"
    )


def product_recommender(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unviewed products per device, based on views before ``cutoff``."""
    events = read_table(spark, data_dir, "raw_events")
    train_events = events.filter(col("time_stamp") < day_start_micros(cutoff) // 1000)
    return recommend(product_events(train_events, PRODUCT_VIEW))


def embed_products(views: DataFrame, dimensions: int = 32) -> DataFrame:
    """Compute a unit-length ``embedding`` per product; similar view contexts give similar vectors.

    Consecutive-view counts are factorized with implicit-feedback ALS, which distributes its
    vectors across the cluster, whereas Word2Vec would hold them all in one process.
    Products with no co-views get the zero vector.
    """
    products = materialize(popularity(views), "popularity")
    product_index = products.selectExpr("product_id", "CAST(rank AS int) AS id")
    pairs, metrics = materialize_with_metrics(
        count_co_views(views)
        .join(product_index.toDF("product_id", "item"), "product_id")
        .join(product_index.toDF("other_id", "user"), "other_id")
        .select("item", "user", log1p("devices").alias("rating")),
        "contexts",
        pairs=count("*"),
    )
    zeros = array_repeat(lit(0.0).cast("float"), dimensions)
    if not metrics["pairs"]:
        return products.select("product_id", "audience", zeros.alias("embedding"))
    num_blocks = metrics["pairs"] // _PAIRS_PER_BLOCK + 4
    als = ALS(rank=dimensions, implicitPrefs=True, alpha=20.0, maxIter=8, seed=7)
    factors = als.setNumBlocks(num_blocks).fit(pairs).itemFactors
    return products.join(factors, col("rank") == col("id"), "left").select(
        "product_id",
        "audience",
        coalesce(_l2_normalize(col("features")), zeros).alias("embedding"),
    )


def _l2_normalize(vector: Column) -> Column:
    def divide_by_norm(squared_norm: Column) -> Column:
        normalized = transform(vector, lambda x: (x / sqrt(squared_norm)).cast("float"))
        return when(squared_norm > 0, normalized)

    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings on the sequence of views within sessions."""
    return embed_products(
        product_events(read_table(spark, data_dir, "raw_events"), PRODUCT_VIEW)
    )
