"""Helpers for writing test rows as Parquet tables in a data folder."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickmart.schemas import TABLES, Schema

# Monday, 1 January 2024, as a datetime and in epoch milliseconds.
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
T0 = 1_704_067_200_000
SECOND = 1000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

OPTION_FIELDS = ("option_label", "option_id", "value_label", "value_id")

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLES["raw_events"]["option"]: pa.list_(
        pa.struct(dict.fromkeys(OPTION_FIELDS, pa.string()))
    ),
}


def make_arrow_table(rows: Sequence[dict], schema: Schema) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def write_folder(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def event(
    device: str | None, offset_ms: float, kind: str = "product_view", **fields
) -> dict:
    """Build a raw event timestamped ``offset_ms`` milliseconds after ``T0``."""
    return {
        "device_id": device,
        "time_stamp": float(T0 + offset_ms),
        "collection": kind,
        **fields,
    }


def make_message(
    offset: int, value: bytes | dict | None, partition: int = 0, **envelope
) -> dict:
    """Build a message from bytes or an event. The default time advances one second per offset."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "events",
        "msg_time": NEW_YEAR + timedelta(seconds=offset),
        "msg_time_type": 0,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        **envelope,
    }
