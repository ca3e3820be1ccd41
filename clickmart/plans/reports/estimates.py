"""Approximate metrics from sketches whose size is bounded regardless of device cardinality."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from clickmart.functions.keys import is_known_member
from clickmart.operators.timeline import with_bounded_window
from clickmart.session import materialize_with_metrics, scratch_folder
from clickmart.sources.tables import read_table, write_table

# Sketches with 2 ** 14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14

MAX_DWELL_MILLIS = 1_800_000
DWELL_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error of a dwell time quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def device_sketches(facts: DataFrame) -> DataFrame:
    """Count views and build a mergeable HyperLogLog sketch of devices per store and day."""
    sketch = hll_sketch_agg("device_id", SKETCH_BITS).alias("sketch")
    dated_facts = facts.dropna(subset="date_id")
    return dated_facts.groupBy("store_id", "date_id").agg(
        count("*").alias("views"), sketch
    )


def estimate_unique_devices(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into estimates per store and day, per store, per day and overall."""
    levels = lit(["store_day", "store", "day", "all"])
    totals = sketches.cube("store_id", "date_id").agg(
        levels[grouping_id().cast("int")].alias("level"),
        F.sum("views").alias("views"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_devices"),
    )
    return totals.select("level", "store_id", "date_id", "views", "approx_devices")


def approx_unique_devices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a sketch per store and day, and estimate distinct devices from the stored sketches."""
    sketches = device_sketches(read_table(spark, data_dir, "wh_fact_view"))
    work_dir = work_dir or scratch_folder(spark, "sketches")
    return estimate_unique_devices(write_table(sketches, work_dir, "device_sketches"))


def estimate_audience_overlap(
    facts: DataFrame, stores_per_block: int = 16
) -> DataFrame:
    """Estimate device union and intersection sizes for each store pair using theta sketches.

    The facts are scanned once to build a sketch per store. To distribute the all-pairs self-join,
    stores are hashed into blocks, and each pair of blocks forms a join key.
    """
    sketch = theta_sketch_agg("device_id", SKETCH_BITS).alias("sketch")
    sketches, metrics = materialize_with_metrics(
        facts.groupBy("store_id").agg(sketch), "audiences", stores=count("*")
    )
    num_blocks = metrics["stores"] // stores_per_block + 1

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.selectExpr(
            f"store_id AS store_{suffix}",
            f"sketch AS sketch_{suffix}",
            f"pmod(hash(store_id), {num_blocks}) AS block_{suffix}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_suffix}",
        )

    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .filter("store_a < store_b")
        .select(
            "store_a",
            "store_b",
            union_size.alias("approx_union"),
            least(intersection_size, union_size).alias("approx_shared"),
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many devices each pair of stores has in common."""
    return estimate_audience_overlap(read_table(spark, data_dir, "wh_fact_view"))


def estimate_dwell_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate dwell time quantiles per store.

    Dwell time is the gap between a known device's consecutive views. Gaps longer than 30 minutes
    are excluded.
    """

    def compute_dwell(window: WindowSpec) -> dict[str, Column]:
        return {"dwell": col("time_stamp") - lag("time_stamp").over(window)}

    partition_keys = ["store_id", "device_id"]
    view_times = (
        facts.filter(isnotnull("time_stamp") & is_known_member(col("device_id")))
        .select(*partition_keys, "time_stamp")
        .distinct()
    )
    quantiles = percentile_approx(
        "dwell", list(DWELL_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        with_bounded_window(
            view_times,
            partition_keys,
            compute_dwell,
            MAX_DWELL_MILLIS,
            order=["time_stamp"],
        )
        .filter(col("dwell") <= MAX_DWELL_MILLIS)
        .groupBy("store_id")
        .agg(
            count("*").alias("dwells"),
            *(
                (quantiles[index] / 1000).alias(name)
                for index, name in enumerate(DWELL_QUANTILES)
            ),
        )
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 page dwell time per store."""
    return estimate_dwell_quantiles(read_table(spark, data_dir, "wh_fact_view"))
