"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return timestamp_micros(lit(to_micros(to_utc(dt) - EPOCH)))


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, from 0 at ``EPOCH``."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_year(timestamp: Column) -> Column:
    """Return the calendar year of ``timestamp`` in UTC."""
    return year(date_from_unix_date(period_number(timestamp, timedelta(days=1))))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))
