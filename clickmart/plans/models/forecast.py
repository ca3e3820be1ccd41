"""Daily traffic forecasts per store."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    date_add,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from clickmart.functions.text import is_non_empty
from clickmart.functions.times import DAY
from clickmart.plans.models.holdout import DEFAULT_CUTOFF, day_start_micros
from clickmart.sources.tables import read_table

# Pseudocount added to each day of the week to smooth weekly seasonality when traffic is sparse.
_PRIOR_EVENTS = 100


def forecast_week(
    events: DataFrame, start_date: date, weeks: int = 5, weekly_decay: float = 0.85
) -> DataFrame:
    """Forecast seven days per store from ``start_date``, using the preceding ``weeks`` of history.

    A store's level is its daily mean, weighted toward recent weeks. Weekly seasonality is pooled
    across stores because per-store estimates are too noisy. The output includes ``actual`` and
    the seasonal ``naive`` baseline (the count one week earlier) for evaluation.
    """
    start_ms, cutoff_ms, end_ms = (
        day_start_micros(start_date + timedelta(weeks=offset)) // 1000
        for offset in (-weeks, 0, 1)
    )
    event_ms = col("time_stamp")
    day = col("day")
    count = col("count")
    daily = (
        events.filter(
            is_non_empty("store_id") & (event_ms >= start_ms) & (event_ms < end_ms)
        )
        .groupBy("store_id", floor((event_ms - cutoff_ms) / (DAY // 1000)).alias("day"))
        .count()
    )

    def sum_by_day(value: Column, day_index: Column) -> Column:
        """Return an array with the sum of ``value`` for each ``day_index`` from 0 to 6."""
        return array(
            *(F.sum(when(day_index == n, value).otherwise(0)) for n in range(7))
        )

    weight_sum = sum(weekly_decay**age for age in range(weeks))
    weighted = when(
        day < 0, count * F.pow(weekly_decay, floor((-1 - day) / 7)) / weight_sum
    )
    weekday_totals = daily.agg(
        sum_by_day(zeroifnull(weighted), pmod(day, lit(7)))
    ).scalar()
    store_stats = daily.groupBy("store_id").agg(
        F.sum(weighted).alias("weekly"),
        sum_by_day(count, day).alias("actual"),
        sum_by_day(count, day + 7).alias("naive"),
    )
    horizon = col("ahead")
    weekly_total = aggregate("weekdays", lit(0.0), lambda acc, x: acc + x)
    day_share = (col("weekdays")[horizon] + _PRIOR_EVENTS) / (
        weekly_total + 7 * _PRIOR_EVENTS
    )
    return (
        store_stats.dropna(subset="weekly")
        .withColumn("weekdays", weekday_totals)
        .withColumn("ahead", explode(sequence(lit(0), lit(6))))
        .select(
            "store_id",
            date_add(lit(start_date.isoformat()).cast("date"), horizon).alias(
                "forecast_date"
            ),
            (col("weekly") * day_share).alias("forecast"),
            col("actual")[horizon].alias("actual"),
            col("naive")[horizon].alias("naive"),
        )
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each store's daily event count for the week starting at ``cutoff``."""
    return forecast_week(read_table(spark, data_dir, "raw_events"), cutoff)
