"""Date and time helpers for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `unix_micros` first convert these timestamps to the session
time zone, which shifts values around daylight saving transitions. These helpers are independent of
the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    expr,
    lit,
    month,
    trunc,
    year,
)

from plumbline.functions.columns import ColumnOrName, as_column, floor_div

EPOCH = date(1970, 1, 1)
# Sentinel expiry date for records that are still current.
OPEN_END_DATE = date(9999, 12, 31)


def timestamp_literal(value: date) -> Column:
    """Convert a Python date or datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast the timestamp to a date."""
    return as_column(timestamp).cast("date")


def day_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to midnight."""
    return day_of(timestamp).cast("timestamp_ntz")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def to_date_key(timestamp: ColumnOrName) -> Column:
    """Convert the timestamp to an integer date key in yyyyMMdd format."""
    day = day_of(timestamp)
    return year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    elapsed = as_column(timestamp) - timestamp_literal(EPOCH)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return floor_div(epoch_micros(end) - epoch_micros(start), 1_000_000)


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_div(epoch_micros(timestamp), width // timedelta(microseconds=1))


def in_period(
    timestamp: ColumnOrName, start: date | None = None, end: date | None = None
) -> Column:
    """Return true if the timestamp is non-null and in `[start, end)`. Both bounds are optional."""
    timestamp = as_column(timestamp)
    in_range = timestamp.isNotNull()
    if start is not None:
        in_range &= timestamp >= timestamp_literal(start)
    if end is not None:
        in_range &= timestamp < timestamp_literal(end)
    return in_range


def is_open_ended(expiry: ColumnOrName) -> Column:
    """Return true if `expiry` falls on `OPEN_END_DATE` at any time of day, and false for null."""
    return day_of(expiry).eqNullSafe(day_of(timestamp_literal(OPEN_END_DATE)))
