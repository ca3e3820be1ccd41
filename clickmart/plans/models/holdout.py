"""Time-based split of events into training and holdout sets."""

from datetime import date

from clickmart.functions.times import DAY

# First day of the holdout period, which is excluded from training. Jobs can override it.
DEFAULT_CUTOFF = date(2024, 2, 5)


def day_start_micros(day: date) -> int:
    """Return the start of a UTC day in epoch microseconds."""
    return (day - date(1970, 1, 1)).days * DAY
