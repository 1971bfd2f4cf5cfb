"""Calendar helpers: Sunday weeks, closed-week windows, yyyymmdd keys, goal horizons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_closed_week_start_py(as_of: dt.date) -> dt.date:
    """Sunday on or before ``as_of``, minus seven days (plain Python, for parameters)."""
    days_since_sunday = (as_of.weekday() + 1) % 7
    return as_of - dt.timedelta(days=days_since_sunday + 7)


def week_start(d: Column) -> Column:
    """Sunday on or before the date (Sunday-to-Saturday weeks)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def last_closed_week_start(as_of: Column) -> Column:
    """Start of the last complete Sunday-to-Saturday week before ``as_of``."""
    return F.date_sub(week_start(as_of), 7)


def date_to_key(d: Column) -> Column:
    """Date as a ``yyyymmdd`` integer key."""
    return F.date_format(d, "yyyyMMdd").cast("bigint")


def key_to_date(k: Column) -> Column:
    """``yyyymmdd`` integer to a date; NULL for numbers that are not real days."""
    txt = F.lpad(k.cast("string"), 8, "0")
    return F.when(k.between(10000101, 99991231), F.try_to_date(txt, "yyyyMMdd"))


def goal_horizon(anchor: Column) -> Column:
    """First Sunday on or after the first day of the month after next."""
    first_of_month_after_next = F.add_months(F.trunc(anchor, "MM"), 2)
    return F.next_day(F.date_sub(first_of_month_after_next, 1), "Sun")


def iso_date_or_null(txt: Column) -> Column:
    """A ``yyyy-mm-dd`` text as a date; anything else is NULL."""
    t = F.trim(txt)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")
