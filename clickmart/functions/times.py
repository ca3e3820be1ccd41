"""Event timestamp conversions and date helpers.

Everything is computed in UTC from the epoch, so results are independent of the session time zone.
Durations are integer microseconds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    isnan,
    least,
    lit,
    pmod,
    rint,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The start of years 1 (inclusive) and 10000 (exclusive), in epoch milliseconds.
_MIN_MILLIS = -62_135_596_800_000
_END_MILLIS = 253_402_300_800_000

# Ticks per second for each epoch unit that trackers have used.
_TICKS_PER_SECOND = {
    "seconds": 1,
    "milliseconds": 10**3,
    "microseconds": 10**6,
    "nanoseconds": 10**9,
}


def is_valid_epoch_millis(millis: Column) -> Column:
    """Check that epoch milliseconds are in years 1 to 9999. Supports Parquet predicate pushdown."""
    return (millis >= _MIN_MILLIS) & (millis < _END_MILLIS)


def epoch_micros(millis: Column) -> Column:
    """Convert epoch milliseconds to microseconds, or null if NaN or outside years 1 to 9999.

    The integer part is scaled as a long, since a double would lose microsecond precision. The
    fraction is rounded, but never up to the next millisecond, which could cross a day boundary.
    """
    whole_millis = floor(millis)
    fraction_micros = least(rint((millis - whole_millis) * 1000).cast("long"), lit(999))
    return when(is_valid_epoch_millis(millis), whole_millis * 1000 + fraction_micros)


def event_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. The unit is not inferred: seconds map to 1970."""
    return timestamp_micros(epoch_micros(millis))


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    return number - pmod(number, lit(step))


def window_start(timestamp: Column, duration_micros: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    return timestamp_micros(floor_to(unix_micros(timestamp), duration_micros))


def whole_second_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, floored to the second."""
    return unix_seconds(timestamp) * 1000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), lit(86_400)) / 3600).cast("int")


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Any fractional seconds are appended without trailing zeros.
    """
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def is_weekend(date: Column) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(date) >= 5


def week_start(date: Column) -> Column:
    """Return the Monday of a date's week."""
    return date_sub(date, weekday(date))


def parse_timestamp_ntz(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ, returning null for other input."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def _is_in_unit(stamp: Column, ticks_per_second: int) -> Column:
    """Check whether a value in this unit gives ten-digit epoch seconds (years 2001 to 2286)."""
    return (stamp >= 1e9 * ticks_per_second) & (stamp < 1e10 * ticks_per_second)


def infer_epoch_unit(stamp: Column) -> Column:
    """Infer an epoch value's unit from its magnitude, or return 'missing' or 'unknown'."""
    case_expr = when(stamp.isNull() | isnan(stamp), "missing")
    for unit, ticks in _TICKS_PER_SECOND.items():
        case_expr = case_expr.when(_is_in_unit(stamp, ticks), unit)
    return case_expr.otherwise("unknown")


def time_in_guessed_unit(stamp: Column) -> Column:
    """Convert an epoch value to a timestamp using its inferred unit.

    The result is floored to the second, or null if the unit cannot be inferred.
    """
    candidate_seconds = (
        when(_is_in_unit(stamp, ticks), rint((stamp - stamp % ticks) / ticks))
        for ticks in _TICKS_PER_SECOND.values()
    )
    return timestamp_seconds(coalesce(*candidate_seconds).cast("long"))
