"""Fiscal calendar operators: week calendar, year bounds, week numbers, closed weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitekpi.functions.dates import last_closed_week_start


def fiscal_calendar_extract(fiscal_days: DataFrame) -> DataFrame:
    """Fiscal year, week start and week number of every fiscal week (from each week's first day)."""
    return (
        fiscal_days.filter(F.col("week_day_number") == 1)
        .select("acc_year", "week_start", "acc_week_number")
        .distinct()
    )


def week_years(fiscal_days: DataFrame) -> DataFrame:
    """(week_start, acc_year, acc_week_number, acc_period) per fiscal week."""
    weeks = (
        fiscal_days.filter(F.col("week_day_number") == 1)
        .select("week_start", "acc_year", "acc_week_number", "acc_period")
        .distinct()
    )
    return weeks


def fiscal_year_bounds(fiscal_days: DataFrame) -> DataFrame:
    """(acc_year, start, end_excl) of every fiscal year: its first day and the day after its last."""
    return fiscal_days.groupBy("acc_year").agg(
        F.min("date").alias("start"), F.date_add(F.max("date"), 1).alias("end_excl")
    )


def year_start(fiscal_days: DataFrame, acc_year: int) -> DataFrame:
    """One-row frame with the start of ``acc_year``: its week 1, day 1."""
    return fiscal_days.filter(
        (F.col("acc_year") == acc_year) & (F.col("acc_week_number") == 1) & (F.col("week_day_number") == 1)
    ).select(F.col("date").alias("year_start"))


def fiscal_week_check(dim_time: DataFrame, fiscal_days: DataFrame, acc_year: int, strict: bool = False) -> DataFrame:
    """Fiscal week number of each calendar date within ``acc_year``, or why it has none.

    week_number = 1 + days since the year start / 7 for aligned dates on or after the
    start (no upper bound). Otherwise NULL with reason ``before_start`` or
    ``unaligned``. ``strict`` stops the job at the first date with a reason. An
    unknown year (no start) stops the job too.
    """
    # The year start is a single value: fetch it once and use it as a literal.
    first = year_start(fiscal_days, acc_year).agg(F.min("year_start").alias("d")).first()
    if first is None or first["d"] is None:
        raise ValueError(f"unknown fiscal year {acc_year}")
    diff = F.datediff(F.col("date"), F.lit(first["d"]).cast("date"))
    reason = (
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .when(diff < 0, F.lit("before_start"))
        .when(F.pmod(diff, F.lit(7)) != 0, F.lit("unaligned"))
    )
    out = dim_time.select(
        "date",
        F.lit(acc_year).cast("int").alias("acc_year"),
        F.when(reason.isNull(), (F.lit(1) + F.floor(diff / 7)).cast("int")).alias("week_number"),
        reason.cast("string").alias("reason"),
    )
    if strict:
        out = out.withColumn(
            "week_number",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("no fiscal week for "), F.col("date").cast("string"), F.lit(": "), F.col("reason"))),
            ).otherwise(F.col("week_number")),
        )
    return out


def last_closed_week(dim_time: DataFrame) -> DataFrame:
    """For each calendar date taken as a run date: last closed week start and window end."""
    lcw = last_closed_week_start(F.col("date"))
    return dim_time.select(
        F.col("date").alias("as_of"),
        lcw.alias("last_closed_week_start"),
        F.date_add(lcw, 7).alias("window_end_excl"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

FISCAL_CALENDAR_EXTRACT_SQL = """
SELECT DISTINCT acc_year, week_start, acc_week_number FROM fiscal_days WHERE week_day_number = 1
"""

LAST_CLOSED_WEEK_SQL = """
SELECT date AS as_of,
       CAST(date - CAST(dayofweek(date) AS INTEGER) - 7 AS DATE) AS last_closed_week_start,
       CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS window_end_excl
FROM dim_time
"""

FISCAL_WEEK_CHECK_SQL = """
WITH s AS (SELECT MIN(date) AS start FROM fiscal_days
           WHERE acc_year = 2025 AND acc_week_number = 1 AND week_day_number = 1),
d AS (SELECT t.date, (t.date - s.start) AS diff FROM dim_time t, s)
SELECT date, 2025 AS acc_year,
       CASE WHEN diff >= 0 AND diff % 7 = 0 THEN CAST(1 + diff // 7 AS INTEGER) END AS week_number,
       CASE WHEN diff < 0 THEN 'before_start' WHEN diff % 7 <> 0 THEN 'unaligned' END AS reason
FROM d
"""
