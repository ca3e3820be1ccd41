"""Read and write the named Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.schemas import TABLES, to_ddl
from clickmart.sources.storage import Storage


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` with its declared schema."""
    schema = TABLES[name]
    df = spark.read.schema(to_ddl(schema)).parquet(table_path(folder, name))
    return df.selectExpr(*schema)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten."""
    path = table_path(folder, name)
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a table exists, after completing any interrupted replacement."""
    storage = Storage(spark, folder)
    storage.settle(folder.rstrip("/"))
    return storage.exists(table_path(folder, name))


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a plain Parquet table via a staging folder, so ``df`` may read from that table."""
    spark = df.sparkSession
    path = table_path(folder, name)
    parent, _, basename = path.rpartition("/")
    old_names = [basename] if has_table(spark, parent, name) else []
    with Storage(spark, parent).replacing(parent, old_names, basename) as staging_dir:
        df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet to a new folder, optionally partitioned by a column.

    Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
    """
    if partition_by is None:
        df.write.parquet(path)
    else:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
