"""Calendar keys in UTC (the session time zone is pinned to UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(value) -> dt.datetime:
    """A naive UTC datetime from a datetime, date or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return as_timestamp(value).date()
    return value


def ts_lit(value) -> Column:
    return F.lit(as_timestamp(value)).cast("timestamp")


def utc_date(c) -> Column:
    return F.to_date(_col(c))


def year_week(c) -> Column:
    """Sunday-based year-week number: the Sunday s on or before the date,
    then year(s) * 100 + (day of year of s - 1) div 7 + 1."""
    d = F.to_date(_col(c))
    s = F.date_sub(d, F.dayofweek(d) - 1)
    return (F.year(s) * 100 + F.floor((F.dayofyear(s) - 1) / 7) + 1).cast("int")


def month_key(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def date_range(c, start, end) -> Column:
    """UTC date of ``c`` between two dates inclusive, written as timestamp
    bounds so that the predicate reaches the Parquet scan."""
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    return (_col(c) >= ts_lit(lo)) & (_col(c) < ts_lit(hi))


def recency_counts(c, as_of, prefix: str, names=("today", "this_week", "this_month")) -> list[Column]:
    """Counts of rows whose UTC date is today, within 7 and within 30 days
    back, with no upper bound (later dates count too)."""
    today = as_date(as_of)
    bounds = [today, today - dt.timedelta(days=7), today - dt.timedelta(days=30)]
    col = _col(c)
    exprs = []
    for name, lo in zip(names, bounds):
        if name == "today":
            cond = (col >= ts_lit(lo)) & (col < ts_lit(lo + dt.timedelta(days=1)))
        else:
            cond = col >= ts_lit(lo)
        exprs.append(F.count_if(cond).alias(f"{prefix}{name}"))
    return exprs
