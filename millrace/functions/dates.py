"""Calendar arithmetic on dates and ``timestamp_ntz`` values.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert such timestamps through the session time zone, which
shifts them around daylight saving transitions. The expressions in this module avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import as_column


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return the datetime as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def is_on_or_after(timestamp: Column | str, since: datetime | None) -> Column:
    """Return whether the timestamp is at or after ``since``; always true if ``since`` is None."""
    return (
        F.lit(True)
        if since is None
        else as_column(timestamp) >= timestamp_ntz_literal(since)
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def in_trailing_days(day: Column | str, as_of: datetime, days: int) -> Column:
    """Return whether ``day`` is between ``days`` days before the as-of date and that date, inclusive."""
    return as_column(day).between(as_of.date() - timedelta(days=days), as_of.date())


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole clock hours since 1970-01-01 00:00."""
    timestamp = as_column(timestamp)
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour, as numbered by ``to_epoch_hour``."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + epoch_hour * F.expr(
        "INTERVAL 1 HOUR"
    )


def count_hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed between ``start`` and ``end``; for example, 08:59 to 09:01 is 1."""
    return to_epoch_hour(end) - to_epoch_hour(start)


def next_monday(day: date) -> date:
    """Return the first Monday on or after ``day``."""
    return day + timedelta(days=-day.weekday() % 7)
