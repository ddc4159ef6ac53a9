"""Time arithmetic on zoneless timestamps, with the run time as a literal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; Catalyst folds arithmetic on it to a constant."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def day_of(value: dt.datetime) -> dt.date:
    return value.date() if isinstance(value, dt.datetime) else value


def minus_days(value: dt.datetime, days: int) -> Column:
    """``value - days x 24 hours`` as a literal."""
    return ts(value - dt.timedelta(days=days))


def minus_minutes(value: dt.datetime, minutes: int) -> Column:
    return ts(value - dt.timedelta(minutes=minutes))


def age_days(as_of: dt.datetime, col: str | Column) -> Column:
    """Whole days between ``col`` and ``as_of``: floor of the age over 24 hours.

    This is the age the retention rules compare, so "older than 28 days" first
    holds at 29 full days.
    """
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.unix_timestamp(ts(as_of).cast("timestamp")) - F.unix_timestamp(c.cast("timestamp"))
    return F.floor(seconds / F.lit(86400))


def older_than_days(as_of: dt.datetime, col: str | Column, days: int) -> Column:
    """``floor(age / 24h) > days`` written as a plain range, so it reaches the scan.

    floor(age_seconds / 86400) > days  <=>  age_seconds >= (days + 1) * 86400
    <=>  col <= as_of - (days + 1) days.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c <= minus_days(as_of, days + 1)


def previous_month_bounds(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``as_of``'s month."""
    first_this = day_of(as_of).replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), last_prev


def on_day(col: str | Column, day: dt.date) -> Column:
    """Calendar date of ``col`` is ``day``, as a half-open range the scan can prune on."""
    c = F.col(col) if isinstance(col, str) else col
    start = dt.datetime.combine(day, dt.time())
    return (c >= ts(start)) & (c < ts(start + dt.timedelta(days=1)))


def in_days(col: str | Column, first: dt.date, last: dt.date) -> Column:
    """Calendar date of ``col`` within ``[first, last]``, as a half-open range."""
    c = F.col(col) if isinstance(col, str) else col
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)
    return (c >= ts(start)) & (c < ts(end))
