"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def date_key(date: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.expr(f"year({date}) * 10000L + month({date}) * 100 + day({date})")


def epoch_period_index(timestamp: str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from 1970-01-01 00:00 UTC."""
    epoch_micros = f"unix_micros({timestamp})"
    period_micros = max(to_microseconds(period), 1)
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros}L)) div {period_micros}L"
    )


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_period_index(timestamp, DAY).cast("int"))


def utc_midnight(date: str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return F.expr(f"timestamp_micros(unix_date({date}) * {to_microseconds(DAY)}L)")
