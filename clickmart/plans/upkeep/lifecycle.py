"""Parquet warehouse maintenance: file compaction, fact retention and personal data erasure.

Each job rewrites only the date partitions and tables that it changes, and is safe to rerun after
an interruption. Stop the loader first, since each table supports only one writer at a time.
"""

import hashlib
from collections.abc import Container
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, isnotnull, struct, when

from clickmart.functions.keys import NULL_ID_KEY, is_known_member, member_key
from clickmart.functions.payloads import ACCEPTED, last_boolean, payload_outcome
from clickmart.functions.text import is_non_empty
from clickmart.operators.events import decode_events, normalize_events
from clickmart.operators.joins import broadcast_if_small, lookup, union_all
from clickmart.operators.star import key_sum
from clickmart.schemas import DIMENSION_KEYS, FACT_TABLE, STAR, STAR_KEYS
from clickmart.session import materialize_with_metrics, scratch_folder, run_concurrently
from clickmart.sources.compaction import TARGET_FILE_BYTES, compact
from clickmart.sources.folders import AppendTable, Folder
from clickmart.sources.tables import read_table, table_path
from clickmart.sources.topics import local_topic
from clickmart.sources.warehouse import Warehouse

VIEW_HISTORY_SCHEMA = dict.fromkeys(
    ["date_id", "store_id", "product_id", "views"], "bigint"
)

_PERSONAL_DIMENSIONS = ("dim_user", "dim_device")
_HISTORY_KEYS = list(VIEW_HISTORY_SCHEMA)[:-1]


def compact_files(warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each dimension and each daily fact partition into files of about ``file_bytes``.

    Rows are unchanged, and a compacted batch is still skipped if it is replayed.
    """
    spark = warehouse.tables[FACT_TABLE].spark
    run_concurrently(
        spark, lambda name: compact(warehouse.tables[name], file_bytes), STAR
    )


def compute_storage_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count, key sum, file count and size of each dimension and fact partition."""

    def get_partition_stats(name: str) -> DataFrame:
        table = warehouse.tables[name]
        row_aggs = count("*").alias("row_count"), key_sum(col(STAR_KEYS[name])).alias(
            "key_sum"
        )
        file_aggs = count("*").alias("files"), F.sum("length").alias("total_bytes")
        file_stats = table.files().groupBy("part").agg(*file_aggs)
        stats = lookup(
            table.read().groupBy(table.part).agg(*row_aggs), file_stats, ["part"]
        )
        return stats.selectExpr(f"'{name}' AS table_name", "int(part) AS date_id", "*")

    return union_all(map(get_partition_stats, STAR)).drop("part")


def history_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return a warehouse folder's table of expired fact counts by day, store and product."""
    return AppendTable(
        spark, table_path(folder, "wh_view_history"), VIEW_HISTORY_SCHEMA, "date_id"
    )


def expire_facts(
    warehouse: Warehouse, history: AppendTable, cutoff_date_id: int
) -> None:
    """Roll up facts before ``cutoff_date_id`` (yyyymmdd) into ``history`` and delete them.

    Undated facts are retained. Users and devices that no remaining fact references are deleted.
    """
    facts = warehouse.tables[FACT_TABLE]
    expired = [
        f for f in facts.folders() if f.part is not None and f.part < cutoff_date_id
    ]
    if expired:
        # Derive the batch name from the expired folders so that a retry does not double count.
        batch = f"expired-{hashlib.sha256(repr(expired).encode()).hexdigest()[:32]}"
        if not history.holds(batch):
            history_folders = _folders_for_days(
                history, {folder.part for folder in expired}
            )
            views = union_all(
                [history.read_folders(history_folders), facts.read_folders(expired)]
            )
            totals = views.groupBy(_HISTORY_KEYS).agg(
                expr("sum(coalesce(views, 1)) AS views")
            )
            history.replace(history_folders, totals.hint("rebalance", "date_id"), batch)
        facts.replace(expired, facts.read([]))
    for name in _PERSONAL_DIMENSIONS:
        key = [DIMENSION_KEYS[name]]
        referenced_keys = facts.read().select(key).distinct()
        _delete_dimension_rows(
            warehouse.tables[name],
            lookup(warehouse.read(name).select(key), referenced_keys, key, "anti"),
        )


def warehouse_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff_date_id: int = 20240219,
) -> DataFrame:
    """Expire old facts in a copy of the warehouse; return row and view counts by table and key."""
    work_dir = work_dir or scratch_folder(spark, "retention")
    warehouse = _writable_copy(spark, data_dir, work_dir)
    history = history_table(spark, work_dir)
    expire_facts(warehouse, history, cutoff_date_id)

    def tag_rows(name: str, df: DataFrame, key: str, views_expr: str) -> DataFrame:
        return df.selectExpr(f"'{name}'", key, views_expr).toDF(
            "table_name", "key_value", "views"
        )

    tagged_dfs = [
        tag_rows(FACT_TABLE, warehouse.read(FACT_TABLE), "date_id", "1L"),
        tag_rows("view_history", history.read(), "date_id", "views"),
        *(
            tag_rows(name, warehouse.read(name), DIMENSION_KEYS[name], "NULL")
            for name in _PERSONAL_DIMENSIONS
        ),
    ]
    aggs = count("*").alias("stored_rows"), F.sum("views").alias("views")
    return union_all(tagged_dfs).groupBy("table_name", "key_value").agg(*aggs)


def find_opted_out_devices(messages: DataFrame) -> DataFrame:
    """Return the ``device_id`` key of each device whose latest consent event is an opt-out.

    Events without a timestamp sort as oldest, and ties resolve to the opt-out. Sentinel keys for
    missing IDs do not identify a single device, so they are excluded.
    """
    payload = col("msg_value")
    events = decode_events(messages, ["time_stamp", "device_id"], keep=["msg_value"])
    consent_events = (
        normalize_events(events)
        .withColumn("consent", last_boolean(payload.cast("string"), "consent"))
        .filter(isnotnull("consent") & is_non_empty("device_id"))
        .filter(payload_outcome(payload) == ACCEPTED)
    )
    latest = F.max(struct("event_time", (~col("consent")).alias("refuses")))
    opted_out = (
        consent_events.groupBy("device_id")
        .agg(latest.alias("latest"))
        .filter("latest.refuses")
    )
    keys = opted_out.select(member_key(col("device_id")).alias("device_id"))
    return keys.filter(is_known_member(col("device_id"))).distinct()


def erase_devices(warehouse: Warehouse, devices: DataFrame) -> None:
    """Anonymize the facts of ``devices``, which must be distinct, and delete their dimension rows.

    Users left without any facts as a result are also deleted. Facts are rewritten last, since they
    are the only way to identify those users.
    """
    facts = warehouse.tables[FACT_TABLE]
    is_opted_out = isnotnull("withdrawn")
    devices = broadcast_if_small(
        devices.selectExpr("device_id", "true AS withdrawn"), "withdrawn"
    )
    join_opt_outs = partial(lookup, table=devices, keys=["device_id"])

    users = (
        join_opt_outs(facts.read())
        .groupBy("user_id")
        .agg(bool_and(is_opted_out).alias("vanishes"))
    )
    orphaned_users = users.filter(col("vanishes") & (col("user_id") != NULL_ID_KEY))
    _delete_dimension_rows(
        warehouse.tables["dim_user"], orphaned_users.select("user_id")
    )
    _delete_dimension_rows(warehouse.tables["dim_device"], devices.select("device_id"))

    affected_days = (
        join_opt_outs(facts.read()).filter(is_opted_out).select("date_id").distinct()
    )
    if folders := _folders_for_days(facts, {day for (day,) in affected_days.collect()}):
        mask_values = dict.fromkeys(["device_id", "user_id"], NULL_ID_KEY)
        mask_values |= dict.fromkeys(["ip_address", "referrer_url"])
        masked_cols = {
            name: when(is_opted_out, v).otherwise(col(name))
            for name, v in mask_values.items()
        }
        anonymized = (
            join_opt_outs(facts.read_folders(folders))
            .withColumns(masked_cols)
            .select(*facts.schema)
        )
        facts.replace(folders, anonymized.hint("rebalance", "date_id"))


def consent_erasure(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Erase opted-out devices from a copy of the warehouse and return its fact table."""
    warehouse = _writable_copy(
        spark, data_dir, work_dir or scratch_folder(spark, "erasure")
    )
    erase_devices(warehouse, find_opted_out_devices(local_topic(data_dir).read(spark)))
    return warehouse.read(FACT_TABLE)


def _writable_copy(spark: SparkSession, data_dir: str, work_dir: str) -> Warehouse:
    """Idempotently copy the fact, user and device tables into a warehouse in ``work_dir``."""
    warehouse = Warehouse.in_folder(
        spark, work_dir, unique_members=False, long_keys=True
    )

    def copy_table(name: str) -> None:
        warehouse.tables[name].append(
            read_table(spark, data_dir, f"wh_{name}"), "copied"
        )

    run_concurrently(spark, copy_table, [FACT_TABLE, *_PERSONAL_DIMENSIONS])
    return warehouse


def _folders_for_days(table: AppendTable, days: Container[int | None]) -> list[Folder]:
    return [folder for folder in table.folders() if folder.part in days]


def _delete_dimension_rows(dimension: AppendTable, keys: DataFrame) -> None:
    """Delete the dimension rows matching ``keys``, skipping the rewrite if none match."""
    existing = dimension.read()
    matched = lookup(
        existing.select(keys.columns).distinct(), keys.distinct(), keys.columns, "semi"
    )
    matched, metrics = materialize_with_metrics(
        matched, "deleted-keys", keys=count("*")
    )
    if metrics["keys"]:
        dimension.replace(
            dimension.folders(), lookup(existing, matched, keys.columns, "anti")
        )
