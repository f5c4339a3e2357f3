"""Instants and wall-clock times that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone in which the warehouse shows its audit timestamps.
WAREHOUSE_TIME_ZONE = "Asia/Jakarta"


def to_utc(ts: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO-8601 text.

    Naive values are taken as UTC.
    """
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def instant(ts: datetime | str) -> Column:
    """A ``timestamp`` literal for a UTC instant, whatever the session zone."""
    u = to_utc(ts)
    return F.lit(u.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")


def wall_clock(ts: datetime | str, tz: str = WAREHOUSE_TIME_ZONE) -> Column:
    """The instant ``ts`` as a ``timestamp_ntz`` wall-clock time in zone ``tz``."""
    u = to_utc(ts)
    utc_ntz = F.lit(u.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of a ``timestamp`` column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), c))


def as_date(d: date | str) -> date:
    return date.fromisoformat(d) if isinstance(d, str) else d


def wall_clock_of(col: str | Column, tz: str = WAREHOUSE_TIME_ZONE) -> Column:
    """A ``timestamp`` column's instants as ``timestamp_ntz`` wall-clock times in zone ``tz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(None, F.lit(tz), c)
