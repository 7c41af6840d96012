"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval

from tillworks.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def plus_seconds(col: ColumnOrName, seconds: float) -> Column:
    """Add seconds to a timestamp."""
    return as_column(col) + make_dt_interval(secs=lit(seconds))


def minus_days(col: ColumnOrName, days: float) -> Column:
    """Subtract 24-hour days from a timestamp."""
    return plus_seconds(col, -days * SECONDS_PER_DAY)


def epoch_micros(col: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return _micros_between(timestamp_ntz_literal("1970-01-01"), col)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return _micros_between(start, end) / MICROS_PER_SECOND


def _micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")
