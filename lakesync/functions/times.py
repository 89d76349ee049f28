"""Current-time helpers and time-zone-independent date and timestamp expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    make_dt_interval,
    substring_index,
)


def to_naive_utc(value: datetime) -> datetime:
    """Convert an aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def session_now(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone, suitable for ``timestamp`` and ``timestamp_ntz`` columns."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def timestamp(value: datetime) -> Column:
    """Build a microsecond-precision literal: ``timestamp_ntz`` if ``value`` is naive, otherwise ``timestamp``."""
    type_name = "TIMESTAMP_LTZ" if value.tzinfo else "TIMESTAMP_NTZ"
    return expr(f"{type_name} '{value.isoformat(' ')}'")


def in_period(ts: Column, start: datetime, end: datetime) -> Column:
    """Check whether ``ts`` falls within the half-open interval ``[start, end)``."""
    return (ts >= timestamp(start)) & (ts < timestamp(end))


def at_hour(date: Column, hour: Column) -> Column:
    """Return the ``timestamp_ntz`` for the start of ``hour`` on ``date``."""
    return date.cast("timestamp_ntz") + make_dt_interval(lit(0), hour)


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding the time zone conversion in ``date_trunc``."""
    return at_hour(ts.cast("date"), F.hour(ts))


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM, returning 'unknown' for null."""
    return coalesce(substring_index(date.cast("string"), "-", 2), lit("unknown"))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    seconds = (end - start).cast("decimal(18,6)")
    return floor(seconds * 1000).cast("bigint")
