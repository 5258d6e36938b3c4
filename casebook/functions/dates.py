"""Date and time column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value) -> Column:
    """A literal instant (``datetime``, ``date`` or ISO text) as timestamp_ntz."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def completed_years(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end``.

    A year completes when ``end`` reaches the same month, day and time of
    day; the result is negative when ``start`` is later.
    """
    return F.timestamp_diff("YEAR", start, end)


def recency_label(ts: Column, as_of: Column) -> Column:
    """'This year', 'Last year' or '<n> years ago' relative to ``as_of``.

    The first two labels compare calendar years; the third counts completed
    years, written as text cut to its first two characters, so '1 years ago'
    can occur when the crime is less than a year old but two calendar
    years back.
    """
    years_ago = F.substring(completed_years(ts, as_of).cast("string"), 1, 2)
    return (F.when(ts.isNull(), F.lit(None).cast("string"))
            .when(F.year(ts) == F.year(as_of), F.lit("This year"))
            .when(F.year(ts) == F.year(as_of) - 1, F.lit("Last year"))
            .otherwise(F.concat(years_ago, F.lit(" years ago"))))


def day_start(day) -> Column:
    """Midnight at the start of a date, as timestamp_ntz."""
    if isinstance(day, Column):
        return day.cast("date").cast("timestamp_ntz")
    return F.lit(str(day)[:10]).cast("date").cast("timestamp_ntz")
