"""Time helpers that give UTC results whatever the session time zone is."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def utc_month_start(ts: Column) -> Column:
    """First day (a date) of the UTC month holding the instant."""
    return F.trunc(utc_date(ts), "month")


def instant_from_utc_wall(wall: Column) -> Column:
    """Instant (TIMESTAMP) whose UTC wall-clock reading is ``wall``."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall.cast("timestamp_ntz")).cast(
        "timestamp"
    )


def month_starts(first: datetime, last: datetime) -> list[datetime]:
    """UTC month starts from the month of ``first`` to the month of ``last``."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        out.append(utc(year, month, 1))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out
