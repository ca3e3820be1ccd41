"""Device segmentation by browsing, search and purchase activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log1p,
    max_by,
)

from clickmart.functions.text import empty_as_null, is_non_empty
from clickmart.schemas import CART_ADD, PURCHASE, SEARCH
from clickmart.session import materialize, materialize_with_metrics
from clickmart.sources.tables import read_table

MEASURES = ("events", "products", "searches", "carts", "purchases")

Centroid = list[float]


def build_device_features(events: DataFrame) -> DataFrame:
    """Aggregate events into the five ``MEASURES`` per device."""
    event_type = col("collection")
    return (
        events.filter(is_non_empty("device_id"))
        .groupBy("device_id")
        .agg(
            count("*").alias("events"),
            count_distinct(empty_as_null("product_id")).alias("products"),
            count_if(event_type == SEARCH).alias("searches"),
            count_if(event_type == CART_ADD).alias("carts"),
            count_if(event_type == PURCHASE).alias("purchases"),
        )
    )


def segment_devices(device_features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each device a ``segment`` using k-means on its log1p-transformed measures.

    Many devices share a feature vector, so the model is fit on distinct points weighted by count.
    """
    devices = materialize(device_features, "behaviour")
    points, metrics = materialize_with_metrics(
        devices.groupBy(*MEASURES).count(), "points", points=count("*")
    )
    if metrics["points"] < 2:
        return devices.withColumn("segment", lit(0))
    centroids = _fit_centroids(points, min(num_segments, metrics["points"]))
    return devices.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _feature_vector() -> Column:
    return array(*map(log1p, MEASURES))


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""

    def squared_distance_sql(centroid: Centroid) -> str:
        coordinates = zip(MEASURES, centroid, strict=True)
        return " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)" for name, value in coordinates
        )

    candidates = (
        expr(
            f"struct({squared_distance_sql(centroid)} AS distance, {index} AS segment)"
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Return the centroids of exactly ``k`` non-empty clusters, from least to most active."""
    k_means = KMeans(k=k, weightCol="count", maxIter=100, tol=1e-3, seed=7)
    model = k_means.fit(
        points.withColumn("features", array_to_vector(_feature_vector()))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        centroids.sort()
        nearest = _nearest_centroid(centroids)
        non_empty_segments, farthest_point = points.agg(
            collect_set(nearest["segment"]),
            max_by(_feature_vector(), nearest["distance"]),
        ).first()
        centroids = [centroids[index] for index in sorted(non_empty_segments)]
        if len(centroids) >= k:
            return centroids
        # k-means can leave a cluster empty; reseed it with the point farthest from its centroid.
        centroids.append(farthest_point)


def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments, numbered from least to most active."""
    return segment_devices(
        build_device_features(read_table(spark, data_dir, "raw_events"))
    )
