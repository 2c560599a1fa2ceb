"""Time arithmetic in integer microseconds, to avoid floating-point drift in time slots."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime, offset_ms: int = 0) -> Column:
    """Return a timestamp literal for ``dt`` plus an optional offset in milliseconds."""
    return F.expr(f"timestamp_micros({to_micros(dt) + offset_ms * 1000})")


def plus_ms(timestamp: Column | str, milliseconds: Column | int) -> Column:
    """Add ``milliseconds`` to ``timestamp``. Nulls propagate."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(milliseconds).cast("bigint") * 1000
    )


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds between two timestamp columns; negative if ``end`` is before ``start``."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")
