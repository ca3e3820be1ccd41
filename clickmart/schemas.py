"""Explicit schemas for every record that the library reads or writes.

A schema is a mapping from column name to Spark type, in column order. Schemas are never inferred,
so a stream can start on an empty topic and upstream schema drift cannot change a table.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The fields of the JSON event sent by the shop's tracker, in source order.
EVENT: Schema = {
    "_id": "string",
    "time_stamp": "double",
    "ip": "string",
    "user_agent": "string",
    "resolution": "string",
    "user_id_db": "string",
    "device_id": "string",
    "api_version": "string",
    "store_id": "string",
    "local_time": "string",
    "show_recommendation": "string",
    "current_url": "string",
    "referrer_url": "string",
    "email_address": "string",
    "recommendation": "boolean",
    "utm_source": "string",
    "utm_medium": "string",
    "collection": "string",
    "product_id": "string",
    "option": (
        "array<struct<option_label:string,option_id:string,value_label:string,value_id:string>>"
    ),
    "id": "string",
}

# The columns of a curated event, in the order that downstream consumers expect.
_CURATED_COLUMNS = (
    "original_id",
    "event_time",
    "product_id",
    "store_id",
    "user_id_db",
    "device_id",
    "ip",
    "user_agent",
    "resolution",
    "api_version",
    "local_time",
    "show_recommendation",
    "current_url",
    "referrer_url",
    "email_address",
    "recommendation",
    "utm_source",
    "utm_medium",
    "collection",
    "option_json",
)
_FLAT_TYPES = {
    **EVENT,
    "original_id": "string",
    "event_time": "timestamp",
    "option_json": "string",
}
CURATED: Schema = {name: _FLAT_TYPES[name] for name in _CURATED_COLUMNS}

# Event types (values of ``collection``) that jobs filter on.
PRODUCT_VIEW = "product_view"
CART_ADD = "cart_add"
PURCHASE = "purchase"
SEARCH = "search"

# The schema of a topic message.
ENVELOPE: Schema = {
    "msg_offset": "bigint",
    "msg_partition": "bigint",
    "topic": "string",
    "msg_time": "timestamp",
    "msg_time_type": "int",
    "msg_key": "binary",
    "msg_value": "binary",
}

# The envelope columns that identify a message within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")

# The six tables of the star schema, in load order: dimensions before facts.
STAR: Mapping[str, Schema] = {
    "dim_product": {"product_id": "int", "product_name": "string"},
    "dim_store": {"store_id": "int", "store_name": "string"},
    "dim_user": {"user_id": "int", "email_address": "string"},
    "dim_device": {
        "device_id": "int",
        "raw_device_id": "string",
        "resolution": "string",
        "user_agent": "string",
        "os": "string",
        "device_model": "string",
        "device_type": "string",
    },
    "dim_date": {
        "full_date": "date",
        "hour": "int",
        "day": "int",
        "month": "int",
        "year": "int",
        "is_weekend": "boolean",
        "date_id": "int",
    },
    "fact_view": {
        "view_id": "int",
        "product_id": "int",
        "device_id": "int",
        "date_id": "int",
        "store_id": "int",
        "user_id": "int",
        "location_id": "int",
        "ip_address": "string",
        "api_version": "string",
        "referrer_url": "string",
        "time_stamp": "bigint",
    },
}

FACT_TABLE = "fact_view"

DIMENSION_KEYS: Mapping[str, str] = {
    "dim_product": "product_id",
    "dim_store": "store_id",
    "dim_user": "user_id",
    "dim_device": "device_id",
    "dim_date": "date_id",
}

STAR_KEYS: Mapping[str, str] = {**DIMENSION_KEYS, FACT_TABLE: "view_id"}

PRODUCT_CATALOG: Schema = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "list_price": "decimal(10,2)",
    "updated_at": "timestamp",
}

STORE_CATALOG: Schema = {
    "store_id": "bigint",
    "store_name": "string",
    "country": "string",
    "host": "string",
}

CLIENT_REQUESTS: Schema = {"request_id": "bigint", "user_agent": "string"}

AGENT_RULES: Schema = {
    "rule_id": "bigint",
    "pattern": "string",
    "family": "string",
    "ignore_case": "boolean",
}

IP_BLOCKS: Schema = {
    "block_id": "bigint",
    "first_ip": "bigint",
    "last_ip": "bigint",
    "location_id": "bigint",
    "country": "string",
    "city": "string",
}


def with_long_keys(schema: Schema) -> Schema:
    """Widen a star table's keys to bigint so the schema can read files of either key width."""
    return {
        name: "bigint" if name.endswith("_id") and dtype == "int" else dtype
        for name, dtype in schema.items()
    }


# The tables in a data folder, each stored as ``<name>.parquet``.
TABLES: Mapping[str, Schema] = {
    "raw_events": EVENT,
    "source_messages": ENVELOPE,
    "view_messages": ENVELOPE,
    "product_catalog": PRODUCT_CATALOG,
    "store_catalog": STORE_CATALOG,
    "ip_blocks": IP_BLOCKS,
    "client_requests": CLIENT_REQUESTS,
    "agent_rules": AGENT_RULES,
    **{f"wh_{name}": with_long_keys(schema) for name, schema in STAR.items()},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
