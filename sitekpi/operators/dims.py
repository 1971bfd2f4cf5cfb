"""Small dimension slices shared by the sales and transfer operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitekpi.functions.dates import lit_date


@dataclass
class DaySlice:
    """Calendar days of a window, ready to join, plus the range of their keys.

    ``key_min``/``key_max`` let callers add a literal ``time_key`` range filter that
    Parquet uses to skip row groups of the fact table (facts are stored roughly in
    time order, so whole row groups fall outside a window).
    """

    days: DataFrame
    key_min: int | None
    key_max: int | None

    def fact_filter(self, key_col: str = "time_key"):
        if self.key_min is None:
            return F.lit(False)
        return F.col(key_col).between(self.key_min, self.key_max)


def day_slice(dim_time: DataFrame, cond, cols: list) -> DaySlice:
    """Rows of ``dim_time`` meeting ``cond``; one small job finds the range of their keys."""
    days = dim_time.filter(cond).select(*cols)
    stats = days.agg(F.min("time_key").alias("lo"), F.max("time_key").alias("hi")).first()
    return DaySlice(days, stats["lo"], stats["hi"])


def weeks_between(dim_time: DataFrame, first_week: dt.date, last_week: dt.date) -> DaySlice:
    """Days whose Sunday week lies from ``first_week`` through ``last_week``."""
    wk = F.col("sunday_saturdayweekstart")
    return day_slice(
        dim_time,
        wk.between(lit_date(first_week), lit_date(last_week)),
        ["time_key", "date", wk.alias("week_start")],
    )


def days_between(dim_time: DataFrame, start: dt.date, end_excl: dt.date) -> DaySlice:
    """Days from ``start`` up to, not including, ``end_excl``."""
    d = F.col("date")
    return day_slice(
        dim_time,
        (d >= lit_date(start)) & (d < lit_date(end_excl)),
        ["time_key", "date", F.col("sunday_saturdayweekstart").alias("week_start")],
    )


def reporting_sites(dim_warehouses: DataFrame, sites) -> DataFrame:
    """Warehouse keys of the reporting sites (codes compared exactly)."""
    return dim_warehouses.filter(F.col("warehouse").isin(list(sites))).select("warehouse_key", "warehouse")
