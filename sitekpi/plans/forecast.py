"""Forecast of each site's cases and labor hours, with a backtest by the same method."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitekpi.config import TOTAL, ReportConfig
from sitekpi.plans.weekly_kpis import WEEKLY_LABOR_KPIS_SQL

# How much less each older week counts: 26 percent less than the one after it.
FADING = 0.3
BACKTEST_WEEKS = 26
FORECAST_WEEKS = 4


def labor_need_forecast(kpis: DataFrame, cfg: ReportConfig, backtest: int = BACKTEST_WEEKS, ahead: int = FORECAST_WEEKS) -> DataFrame:
    """Cases and labor hours per site for the last ``backtest`` closed weeks and the next ``ahead`` ones.

    A week is predicted as the mean of all earlier weeks that have a figure, recent ones
    counting most; a site without earlier figures gets 0. ``kpis`` is the weekly KPI table.
    """
    sites = kpis.where(F.col("warehouse") != TOTAL).select("warehouse", "week_start", "cases", F.col("raw_labor_hours").alias("hours"))
    last = cfg.last_closed_week
    first, end = last - dt.timedelta(weeks=backtest - 1), last + dt.timedelta(weeks=ahead)
    weeks = sites.groupBy("warehouse").agg(F.explode(F.sequence(F.lit(cfg.report_start), F.lit(end), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    every = weeks.join(sites.where(F.col("week_start") <= F.lit(last)), ["warehouse", "week_start"], "left")

    earlier = Window.partitionBy("warehouse").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.exp(FADING * F.datediff("week_start", F.lit(cfg.report_start)) / 7)

    def predicted(figure):
        known = F.sum(F.when(F.col(figure).isNotNull(), weight)).over(earlier)
        return F.greatest(F.coalesce(F.sum(F.col(figure) * weight).over(earlier) / known, F.lit(0.0)), F.lit(0.0))

    return every.select(
        "warehouse", "week_start",
        F.when(F.col("week_start") > F.lit(last), "forecast").otherwise("backtest").alias("kind"),
        predicted("cases").alias("predicted_cases"), predicted("hours").alias("predicted_hours"),
        F.col("cases").alias("actual_cases"), F.col("hours").alias("actual_hours"),
    ).where(F.col("week_start") >= F.lit(first))


LABOR_NEED_FORECAST_SQL = f"""
WITH kpis AS ({WEEKLY_LABOR_KPIS_SQL}),
sites AS (SELECT DISTINCT warehouse FROM kpis WHERE warehouse <> 'TOTAL'),
weeks AS (SELECT CAST(w AS DATE) AS week_start FROM generate_series(DATE '2025-07-20', DATE '2026-02-08', INTERVAL 7 DAY) s(w)),
means AS (
  SELECT s.warehouse, w.week_start,
         SUM(k.cases * exp(-{FADING} * (w.week_start - k.week_start) / 7)) / SUM(exp(-{FADING} * (w.week_start - k.week_start) / 7)) FILTER (k.cases IS NOT NULL) AS cases,
         SUM(k.raw_labor_hours * exp(-{FADING} * (w.week_start - k.week_start) / 7)) / SUM(exp(-{FADING} * (w.week_start - k.week_start) / 7)) FILTER (k.raw_labor_hours IS NOT NULL) AS hours
  FROM sites s CROSS JOIN weeks w LEFT JOIN kpis k ON k.warehouse = s.warehouse AND k.week_start < w.week_start
  GROUP BY ALL)
SELECT m.warehouse, m.week_start, CASE WHEN m.week_start > DATE '2026-01-11' THEN 'forecast' ELSE 'backtest' END AS kind,
       greatest(coalesce(m.cases, 0), 0) AS predicted_cases, greatest(coalesce(m.hours, 0), 0) AS predicted_hours,
       k.cases AS actual_cases, k.raw_labor_hours AS actual_hours
FROM means m LEFT JOIN kpis k ON k.warehouse = m.warehouse AND k.week_start = m.week_start
"""
