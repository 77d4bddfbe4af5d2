"""UTC event dates and calendar periods (weeks start on Sunday)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
PERIODS = ("week", "month", "quarter")


def event_ts(millis: Column | str) -> Column:
    return F.timestamp_millis(F.col(millis) if isinstance(millis, str) else millis)


def event_date(millis: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session time zone."""
    m = F.col(millis) if isinstance(millis, str) else millis
    return F.date_from_unix_date(F.floor(m / F.lit(MILLIS_PER_DAY)).cast("int"))


def period_start(d: Column | str, period: str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    if period == "week":
        return F.date_sub(c, F.dayofweek(c) - F.lit(1))
    if period == "month":
        return F.trunc(c, "month")
    if period == "quarter":
        return F.trunc(c, "quarter")
    raise ValueError(f"unknown period {period!r}")


def previous_period_start(d: Column | str, period: str) -> Column:
    start = period_start(d, period)
    if period == "week":
        return F.date_sub(start, 7)
    if period == "month":
        return F.add_months(start, -1)
    return F.add_months(start, -3)
