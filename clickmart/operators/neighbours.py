"""Input features for the product models: popularity and co-view counts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lag,
    lit,
    pmod,
    struct,
)

from clickmart.operators.sessions import SESSION_GAP
from clickmart.operators.timeline import (
    RunningAggregate,
    with_bounded_window,
    with_running_aggregates,
)

# Products tied on audience are hashed into this many buckets and ranked in parallel.
_TIE_PARTS = 64


def popularity(views: DataFrame) -> DataFrame:
    """Return each product's distinct device count (``audience``) and popularity ``rank``.

    Ranks start at 1 and have no ties or gaps.
    """
    audiences = views.groupBy("product_id").agg(
        count_distinct("device_id").alias("audience")
    )
    bucket = pmod(F.hash("product_id"), lit(_TIE_PARTS)) - col("audience") * _TIE_PARTS
    ranked = with_running_aggregates(
        audiences.withColumn("part", bucket),
        keys=[],
        order=["part", "product_id"],
        width=1,
        rank=RunningAggregate(F.sum, lit(1)),
    )
    return ranked.drop("part")


def count_co_views(views: DataFrame, max_lag: int = 3) -> DataFrame:
    """Count the ``devices`` that viewed ``product_id`` and ``other_id`` in close succession.

    The views must be at most ``max_lag`` views and 30 minutes apart, in either order. Each view is
    in a bounded number of pairs and each device counts once per pair, so bots get no extra weight.
    """

    def lag_views(window: WindowSpec) -> dict[str, Column]:
        view = struct(col("at").alias("other_at"), col("product_id").alias("other_id"))
        lags = (lag(view, offset).over(window) for offset in range(1, max_lag + 1))
        return {"earlier": array(*lags)}

    distinct_views = views.select("device_id", "at", "product_id").distinct()
    symmetric_pairs = (
        "stack(2, product_id, other_id, other_id, product_id) AS (product_id, other_id)"
    )
    return (
        with_bounded_window(
            distinct_views, ["device_id"], lag_views, SESSION_GAP, ["at", "product_id"]
        )
        .select("device_id", "at", "product_id", inline("earlier"))
        .filter(f"other_id != product_id AND at - other_at <= {SESSION_GAP}")
        .selectExpr("device_id", symmetric_pairs)
        .groupBy("product_id", "other_id")
        .agg(count_distinct("device_id").alias("devices"))
    )
