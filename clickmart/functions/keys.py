"""Deterministic surrogate keys for the warehouse.

Each key is derived from the raw ID alone, so fact and dimension keys match without a lookup and
batches can be processed on any executor, in any order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofmonth,
    ifnull,
    month,
    regexp_replace,
    when,
    xxhash64,
    year,
)

from clickmart.functions.times import format_utc

# The values Spark's ``hash`` returns for a null ID and an empty ID.
NULL_ID_KEY = 42
EMPTY_ID_KEY = 142_593_372

_INT_MIN = -(2**31)
_PLAIN_NUMBER = r"\A\d{1,9}\z"
_LOOSE_NUMBER = r"\A\s*+(?<sign>[+-]?)(?=[\d.])(?<digits>\d*+)(?:\.\d*+)?\s*+\z"


def hash_key(text: Column) -> Column:
    """Return a string's absolute 32-bit hash. ``_INT_MIN`` is left as is to avoid overflow."""
    hashed = F.hash(text)
    return when(hashed == _INT_MIN, hashed).otherwise(F.abs(hashed))


def id_number(raw_id: Column) -> Column:
    """Parse an ID as an int, or return null if it cannot be parsed.

    Surrounding whitespace and a sign are allowed, and any fraction is truncated. Only numeric
    strings are cast, because failed casts are slow.
    """
    integer_part = regexp_replace(raw_id, _LOOSE_NUMBER, "${sign}0${digits}")
    return (
        when(raw_id.rlike(_PLAIN_NUMBER), raw_id)
        .when(raw_id.rlike(_LOOSE_NUMBER), integer_part)
        .try_cast("int")
    )


def member_key(raw_id: Column, keep_null: bool = False) -> Column:
    """Return a product, store, user or device dimension key: the numeric ID, or else its hash.

    Unless ``keep_null`` is set, a null ID maps to ``NULL_ID_KEY`` and collides with the real ID 42.
    """
    key = coalesce(id_number(raw_id), hash_key(raw_id))
    return when(raw_id.isNotNull(), key) if keep_null else key


def event_key(original_id: Column, ip: Column, timestamp: Column) -> Column:
    """Hash the event ID, or the IP and timestamp if the ID is null. The key is not unique."""
    return hash_key(ifnull(original_id, concat_ws("-", ip, format_utc(timestamp))))


def day_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (year(date) * 100 + month(date)) * 100 + dayofmonth(date)


def wide_key(field: Column, raw_id: Column) -> Column:
    """Hash the field and raw ID to a 64-bit key, for data volumes where 32-bit keys collide."""
    return xxhash64(field, raw_id)


def is_known_member(key: Column) -> Column:
    """Check that a key is not the sentinel for a null or empty ID."""
    return ~key.isin(NULL_ID_KEY, EMPTY_ID_KEY)
