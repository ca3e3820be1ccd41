"""Command-line interface for running streaming queries and jobs over a data directory."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

import pyspark
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmart.jobs import all_jobs
from clickmart.plans.loading.loads import load_archive
from clickmart.plans.quality.delivery import repair_relay
from clickmart.plans.upkeep import lifecycle
from clickmart.session import build_session, tidy_scratch
from clickmart.settings import DatabaseSettings, KafkaSettings, SettingsError
from clickmart.sources.database import Database
from clickmart.sources.tables import read_table
from clickmart.sources.topics import (
    LOCAL_TOPIC,
    SOURCE_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import counts, ingest, monitoring, visitors
from clickmart.streaming.loader import start_distinct_load, start_star_load
from clickmart.streaming.relay import reject_table, start_relay
from clickmart.streaming.runner import DEFAULT_INTERVAL, Run, run_until_stopped

_KAFKA = "kafka:"
_POSTGRES = "postgres"
_TOPIC_HELP = f"'{_KAFKA}NAME' or a Parquet folder (default: %(default)s)"

# Maven coordinates of the Kafka connector and PostgreSQL driver, which Spark does not bundle.
_KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
_POSTGRES_PACKAGE = "org.postgresql:postgresql:42.7.4"

# Environment variable prefixes for the external and local Kafka clusters.
_OUTSIDE, _LOCAL = "SRC_KAFKA", "KAFKA"

# Live tables that read only the topic, followed by those that also join a static table.
_LIVE_TABLES = {
    "extents": monitoring.start_topic_scan,
    "late-events": monitoring.start_late_events,
    "store-counts": counts.start_store_counts,
    "trending": counts.start_trending_products,
    "sessions": visitors.start_sessions,
    "recent-views": visitors.start_recently_viewed,
    "view-to-cart": visitors.start_view_to_cart,
}
_JOINED_LIVE_TABLES = {
    "category-counts": (counts.start_category_counts, "product_catalog"),
    "daily-views": (counts.start_daily_views, "wh_fact_view"),
}


def _create_spark_session(args: Namespace) -> SparkSession:
    """Create a SparkSession, adding the required connectors unless the user supplies JARs."""
    topics = (getattr(args, name, None) or "" for name in ("source", "local", "target"))
    packages = (
        [_KAFKA_PACKAGE] if any(topic.startswith(_KAFKA) for topic in topics) else []
    )
    if getattr(args, "warehouse", None) == _POSTGRES:
        packages.append(_POSTGRES_PACKAGE)
    if not packages or _has_user_jars():
        return build_session(f"clickmart {args.command}")
    return build_session(
        f"clickmart {args.command}", {"spark.jars.packages": ",".join(packages)}
    )


def _has_user_jars() -> bool:
    """Return True under ``spark-submit``, or if submit arguments or Spark defaults specify JARs."""
    conf_dir = (
        os.environ.get("SPARK_CONF_DIR") or f"{os.environ.get('SPARK_HOME', '')}/conf"
    )
    defaults_path = Path(conf_dir, "spark-defaults.conf")
    entries = os.environ.get("PYSPARK_SUBMIT_ARGS", "").split()
    entries += defaults_path.read_text().splitlines() if defaults_path.is_file() else []
    has_jars = any(
        entry.startswith(("--packages", "--jars", "spark.jars")) for entry in entries
    )
    return has_jars or "PYSPARK_GATEWAY_PORT" in os.environ


def _topic(address: str, env_prefix: str, batch_limit: int | None = None) -> Topic:
    if not address.startswith(_KAFKA):
        return FolderTopic(address, max_files_per_batch=batch_limit)
    settings = KafkaSettings.from_environment(os.environ, env_prefix)
    return KafkaTopic(address.removeprefix(_KAFKA), settings, batch_limit)


def _start_relay(
    spark: SparkSession, source: Topic, args: Namespace, run: Run
) -> StreamingQuery:
    target = _topic(args.target, _LOCAL)
    return start_relay(spark, source, target, reject_table(spark, args.rejects), run)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    options = {
        "unique_members": not args.repeat_members,
        "keep_null_ids": args.keep_null_ids,
    }
    if args.warehouse != _POSTGRES:
        return Warehouse.in_folder(spark, args.warehouse, **options)
    settings = DatabaseSettings.from_environment(os.environ)
    return Warehouse.in_database(Database(spark, settings), **options)


def _load(
    spark: SparkSession, source: Topic, args: Namespace, run: Run
) -> StreamingQuery:
    if args.compact_every and args.warehouse == _POSTGRES:
        raise SystemExit("--compact-every needs a Parquet warehouse")
    start_query = start_distinct_load if args.distinct else start_star_load
    return start_query(
        spark, source, _open_warehouse(spark, args), run, args.compact_every
    )


def _start_ingest(
    spark: SparkSession, source: Topic, args: Namespace, run: Run
) -> StreamingQuery:
    events = ingest.event_table(spark, args.events)
    quarantine = reject_table(spark, args.quarantine)
    return ingest.start_validated_ingest(spark, source, events, quarantine, run)


def _start_dedup(
    spark: SparkSession, source: Topic, args: Namespace, run: Run
) -> StreamingQuery:
    return ingest.start_dedup(
        spark, source, ingest.event_table(spark, args.events), run
    )


def _start_live_table(
    spark: SparkSession, source: Topic, args: Namespace, run: Run
) -> StreamingQuery:
    if args.table in _LIVE_TABLES:
        return _LIVE_TABLES[args.table](spark, source, args.folder, run)
    start_query, table = _JOINED_LIVE_TABLES[args.table]
    if not args.data_dir:
        raise SystemExit(f"{args.table} needs --data-dir, to read {table}")
    return start_query(
        spark, source, lambda: read_table(spark, args.data_dir, table), args.folder, run
    )


def _run_stream(args: Namespace) -> None:
    source = _topic(args.source, args.source_cluster, args.batch_limit)
    run = Run(args.checkpoint, None if args.once else args.interval)
    run_until_stopped(args.start(_create_spark_session(args), source, args, run))


def _run_job(args: Namespace) -> None:
    job = all_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"There is no job {args.job}; 'clickmart jobs' lists them")
    options = {
        name: getattr(args, name)
        for name in ("work_dir", "cutoff")
        if getattr(args, name)
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    spark = build_session(f"clickmart {args.job}")
    with tidy_scratch(spark):
        result_df = job(spark, args.data_dir, **options)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


def _run_backfill(args: Namespace) -> None:
    spark = _create_spark_session(args)
    events_df = read_table(spark, args.data_dir, "raw_events")
    load_archive(events_df, _open_warehouse(spark, args), args.batch)


def _run_maintenance(args: Namespace) -> None:
    spark = _create_spark_session(args)
    with tidy_scratch(spark):
        args.upkeep(spark, args)


def _repair(spark: SparkSession, args: Namespace) -> None:
    local, target = (
        _topic(address, _LOCAL) for address in (args.local, args.target or args.local)
    )
    repair_relay(spark, _topic(args.source, _OUTSIDE), local, target)


def _open_folder_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.in_folder(spark, args.folder, long_keys=args.long_keys)


def _compact(spark: SparkSession, args: Namespace) -> None:
    lifecycle.compact_files(_open_folder_warehouse(spark, args))


def _expire(spark: SparkSession, args: Namespace) -> None:
    history = lifecycle.history_table(spark, args.folder)
    cutoff_key = int(f"{args.before:%Y%m%d}")
    lifecycle.expire_facts(_open_folder_warehouse(spark, args), history, cutoff_key)


def _erase(spark: SparkSession, args: Namespace) -> None:
    opted_out_df = lifecycle.find_opted_out_devices(
        _topic(args.source, _LOCAL).read(spark)
    )
    lifecycle.erase_devices(_open_folder_warehouse(spark, args), opted_out_df)


def _list_jobs(_: Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clickmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    default_topics = {
        _OUTSIDE: _KAFKA + os.environ.get("SRC_KAFKA_INPUT_TOPIC", SOURCE_TOPIC),
        _LOCAL: _KAFKA + os.environ.get("KAFKA_OUTPUT_TOPIC", LOCAL_TOPIC),
    }

    def add_stream_command(
        name: str, start_query, env_prefix: str, help_text: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(
            action=_run_stream, start=start_query, source_cluster=env_prefix
        )
        command.add_argument(
            "--source", default=default_topics[env_prefix], help=_TOPIC_HELP
        )
        command.add_argument(
            "--checkpoint", required=True, help="shared folder for the position"
        )
        command.add_argument(
            "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
        )
        command.add_argument("--once", action="store_true", help="catch up, then end")
        command.add_argument(
            "--batch-limit", type=int, help="messages or files per batch"
        )
        return command

    command = add_stream_command(
        "relay", _start_relay, _OUTSIDE, "copy the tracker's topic to the local one"
    )
    command.add_argument("--target", default=default_topics[_LOCAL], help=_TOPIC_HELP)
    command.add_argument(
        "--rejects", required=True, help="folder for messages that are not text"
    )

    load = add_stream_command(
        "load", _load, _LOCAL, "load the local topic into the star schema"
    )
    load.add_argument(
        "--distinct", action="store_true", help="load a redelivered event once"
    )
    load.add_argument(
        "--compact-every", type=int, default=0, help="batches between file merges"
    )
    backfill = subparsers.add_parser(
        "backfill", help="load an event archive into the star schema"
    )
    backfill.set_defaults(action=_run_backfill)
    backfill.add_argument("data_dir")
    backfill.add_argument(
        "--batch", required=True, help="a name under which it is loaded once"
    )
    for command in (load, backfill):
        command.add_argument(
            "--warehouse", default=_POSTGRES, help="folder (default: PostgreSQL)"
        )
        command.add_argument(
            "--repeat-members", action="store_true", help="append known keys too"
        )
        command.add_argument(
            "--keep-null-ids", action="store_true", help="null ids give null keys"
        )

    command = add_stream_command(
        "ingest", _start_ingest, _OUTSIDE, "validate and curate the tracker's topic"
    )
    command.add_argument("--events", required=True, help="folder for curated events")
    command.add_argument(
        "--quarantine", required=True, help="folder for unusable messages"
    )

    command = add_stream_command(
        "dedup",
        _start_dedup,
        _LOCAL,
        "curate the local topic without redelivered events",
    )
    command.add_argument("--events", required=True, help="folder for curated events")

    command = add_stream_command(
        "live",
        _start_live_table,
        _LOCAL,
        "keep a live table current from the local topic",
    )
    command.add_argument("table", choices=[*_LIVE_TABLES, *_JOINED_LIVE_TABLES])
    command.add_argument("--folder", required=True, help="where the table is kept")
    command.add_argument(
        "--data-dir", help="data folder with the catalog and the warehouse"
    )

    def add_maintenance_command(
        name: str, action, help_text: str, needs_warehouse: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(action=_run_maintenance, upkeep=action)
        if needs_warehouse:
            command.add_argument(
                "folder", help="the Parquet warehouse, with its loader stopped"
            )
            command.add_argument(
                "--long-keys", action="store_true", help="its keys are 64-bit"
            )
        return command

    command = add_maintenance_command(
        "repair", _repair, "publish what the relay lost", needs_warehouse=False
    )
    command.add_argument("--source", default=default_topics[_OUTSIDE], help=_TOPIC_HELP)
    command.add_argument("--local", default=default_topics[_LOCAL], help=_TOPIC_HELP)
    command.add_argument("--target", help="where to publish (default: the local topic)")

    add_maintenance_command("compact", _compact, "merge the warehouse's small files")
    command = add_maintenance_command(
        "expire", _expire, "replace old facts by their daily counts"
    )
    command.add_argument(
        "--before", required=True, type=date.fromisoformat, help="first day kept"
    )
    command = add_maintenance_command(
        "erase", _erase, "erase the devices that refuse consent"
    )
    command.add_argument("--source", default=default_topics[_LOCAL], help=_TOPIC_HELP)

    command = subparsers.add_parser("run", help="run one job over a data folder")
    command.set_defaults(action=_run_job)
    command.add_argument("job")
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="new folder for the result (default: show some rows)"
    )
    command.add_argument("--work-dir", help="where a job that stores tables puts them")
    command.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day a model predicts"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickmart").setLevel(os.environ.get("LOG_LEVEL", "INFO").upper())
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except SettingsError as error:
        raise SystemExit(str(error)) from None
