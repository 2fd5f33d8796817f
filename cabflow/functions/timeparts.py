"""Time expressions over zone-less local timestamps (UTC session clock)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First instant of the calendar month."""
    return F.date_trunc("month", _col(ts))


def hour_start(ts: str | Column) -> Column:
    """Start of the hour."""
    return F.date_trunc("hour", _col(ts))


def as_timestamp(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def on_day(ts: str | Column, day: str | dt.date) -> Column:
    """The timestamp falls on the calendar day: a half-open range, so the
    predicate reaches the Parquet scan as two pushed filters."""
    start = as_timestamp(as_date(day))
    end = start + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed minutes from start to end, truncated toward zero (signed):
    50 s to 70 s past a minute gives 0; negative spans give negative minutes."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))
