"""Helpers for evaluating column expressions and temporarily overriding session config."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmart.schemas import Schema
from tests.folders import make_arrow_table


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], **schema: str
) -> DataFrame:
    """Create a DataFrame from tuples, with columns given as ``name="type"``."""
    return dataframe_from_dicts(
        spark, [dict(zip(schema, row, strict=True)) for row in rows], schema
    )


def dataframe_from_dicts(
    spark: SparkSession, rows: list[dict], schema: Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply ``column_fn`` to the values and return a mapping from each input to its result."""
    values = list(values)
    results = (
        make_dataframe(spark, zip(values), value=data_type)
        .select(column_fn(col("value")))
        .toArrow()
    )
    return dict(zip(values, results.column(0).to_pylist(), strict=True))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
