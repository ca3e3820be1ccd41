"""Corpus table schemas, loading, and handling of null and duplicate ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from clickmart.operators.ranking import nulls_last
from clickmart.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored. It may have wider types or more columns than ``SCHEMAS`` lists."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key``, and keep the row with the smallest ``order_col`` per key.

    Nulls sort last. In the common case of no duplicate keys, only the keys are shuffled.
    """
    df = df.filter(col(key).isNotNull()).withColumn(key, col(key).cast("long"))
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    sort_key = struct(*nulls_last(order_col), xxhash64(to_json(struct("*"))))
    return (
        df.groupBy(key).agg(min_by(struct("*"), sort_key).alias("row")).select("row.*")
    )
