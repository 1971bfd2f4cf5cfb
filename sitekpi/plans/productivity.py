"""Where labor cost comes from: job titles, the work of a week, and goods moved both ways."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitekpi.config import TOTAL, ReportConfig
from sitekpi.functions.dates import key_to_date, week_start
from sitekpi.functions.numeric import safe_ratio
from sitekpi.functions.text import relabel_sites
from sitekpi.operators.calendar import week_years
from sitekpi.operators.sales import SALES_SUM, kept_sales
from sitekpi.plans.weekly_kpis import WEEKLY_KPI_SQL_CTES, weekly_labor_kpis
from sitekpi.session import materialize
from sitekpi.sources.inbox import payroll_history_load
from sitekpi.sources.tables import Tables
from sitekpi.sources.timecards import TIMECARD_SQL_CTES, timecard_cleaning, with_site

# Two shipments in opposite directions cancel out if they left at most this many days apart.
CROSSING_DAYS = 28


def job_title_cost(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Labor cost per case of each site split by job title, per fiscal period.

    A week's labor cost is divided among its job titles in proportion to their timecard pay.
    Weeks without timecards, payroll, fiscal year or pay above 0 are left out.
    """
    title = F.upper(F.trim(F.regexp_replace("job_title", r"(?U)\s+", " ")))
    lines = with_site(timecard_cleaning(t.timecard_lines)).select(
        week_start(F.col("date")).alias("week_start"),
        relabel_sites(F.col("warehouse"), cfg.site_labels).alias("warehouse"),
        title.alias("job_title"), "total_hours", "pay_rate_amount",
    )
    week = ["week_start", "warehouse"]
    titles = lines.groupBy(*week, "job_title").agg(F.sum("total_hours").alias("hours"), F.sum("pay_rate_amount").alias("pay"))
    titles = titles.withColumn("week_pay", F.sum("pay").over(Window.partitionBy(*week))).where("week_pay > 0")
    weeks = weekly_labor_kpis(t, cfg).where(F.col("warehouse") != TOTAL).select("acc_year", *week, "all_cases", "raw_labor_cost")
    weeks = weeks.where("acc_year IS NOT NULL AND raw_labor_cost IS NOT NULL").join(week_years(t.fiscal_days).select("week_start", "acc_period"), "week_start")
    counted = materialize(titles.join(weeks, week), "title_weeks")

    period = ["acc_year", "acc_period", "warehouse"]
    cases = counted.select(*period, "week_start", "all_cases").distinct().groupBy(*period).agg(F.sum("all_cases").alias("period_cases"))
    share = F.col("raw_labor_cost") * F.col("pay").cast("double") / F.col("week_pay").cast("double")
    sums = counted.groupBy(*period, "job_title").agg(F.sum("hours").cast(SALES_SUM).alias("hours"), F.sum("pay").cast(SALES_SUM).alias("pay"), F.sum(share).alias("labor_cost"))
    return sums.join(cases, period).select(
        *period, "job_title", "hours", "pay",
        safe_ratio(F.col("pay"), F.col("hours")).alias("pay_per_hour"),
        "labor_cost",
        safe_ratio(F.col("labor_cost"), F.col("period_cases")).alias("labor_cost_per_case"),
    )


def fitted_hours(weeks: pd.DataFrame) -> pd.DataFrame:
    """``weeks`` of one site with expected_hours: the least-squares fit of hours on cases, weight and lines.

    Columns are centred and brought to one scale, so units don't matter; one that never varies is left out.
    """
    work = weeks[["cases", "weight", "lines"]].to_numpy(float)
    hours = weeks["actual_hours"].to_numpy(float)
    centred = work - work.mean(axis=0)
    size = np.linalg.norm(centred, axis=0)
    varies = size > 1e-12 * np.linalg.norm(work, axis=0)
    scaled = centred[:, varies] / size[varies]
    slopes = np.linalg.lstsq(scaled, hours - hours.mean(), rcond=1e-10)[0]
    return weeks[["week_start", "warehouse"]].assign(expected_hours=hours.mean() + scaled @ slopes)


def volume_adjusted_hours(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Labor hours that each site's weekly work should have taken, going by all of its own weeks.

    The facts are summed per week and site by Spark; one task then fits a site's weeks,
    of which there are 52 a year.
    """
    week = ["week_start", "warehouse"]
    sums = kept_sales(t, cfg, sums={"weight": F.col("caseshipweight")})
    hours = payroll_history_load(t.inbox_files).where("raw_labor_hours IS NOT NULL").select(*week, F.col("raw_labor_hours").alias("actual_hours"))
    rows = sums.join(hours, week).select(
        *week,
        *[F.coalesce(c, F.lit(0)).cast(SALES_SUM).alias(c) for c in ("cases", "weight")],
        F.col("fact_rows").alias("lines"),
        F.col("actual_hours").cast("decimal(18,4)").alias("actual_hours"),
    )
    rows = materialize(rows, "weekly_work")
    numbers = rows.select(*week, *[F.col(c).cast("double").alias(c) for c in ("cases", "weight", "lines", "actual_hours")])
    fitted = numbers.groupBy("warehouse").applyInPandas(fitted_hours, "week_start date, warehouse string, expected_hours double")
    return rows.join(fitted, week).withColumn("productivity", safe_ratio(F.col("expected_hours"), F.col("actual_hours")))


def crossed_transfers(t: Tables, days: int = CROSSING_DAYS) -> DataFrame:
    """Goods that two warehouses shipped to each other at most ``days`` days apart, per product and pair.

    Shipments are matched first come, first served, which matches as much as can be. A day's
    shipments of a pair are summed first, so a pair has at most one row a day. Each direction is
    a running total in which a position divides goods that are matched or too old from
    those still open; every day, what is open on both sides is matched.
    """
    sender, receiver = F.col("transfer_from_warehouse"), F.col("transfer_to_warehouse")
    head = t.xfer_header.where(sender != receiver).select("reference_number", key_to_date(F.col("ship_date")).alias("day"), sender.alias("sender"), receiver.alias("receiver"))
    lines = t.xfer_detail.distinct().where("ship_quantity > 0").join(head.where("day IS NOT NULL"), "reference_number")
    pair = ["product", "warehouse_a", "warehouse_b"]
    forth = F.col("sender") < F.col("receiver")

    def sent(direction):
        return F.coalesce(F.sum(F.when(direction, F.col("ship_quantity"))), F.lit(0)).cast(SALES_SUM)

    daily = lines.groupBy("product", F.least("sender", "receiver").alias("warehouse_a"), F.greatest("sender", "receiver").alias("warehouse_b"), "day").agg(
        sent(forth).alias("a"), sent(~forth).alias("b")
    )
    by_day = Window.partitionBy(*pair).orderBy(F.unix_date("day"))
    so_far, too_old = by_day.rangeBetween(Window.unboundedPreceding, 0), by_day.rangeBetween(Window.unboundedPreceding, -days - 1)
    totals = {f"{c}_sent": F.sum(c).over(so_far).cast(SALES_SUM) for c in "ab"} | {f"{c}_old": F.coalesce(F.sum(c).over(too_old), F.lit(0)).cast(SALES_SUM) for c in "ab"}
    histories = daily.withColumns(totals).groupBy(*pair).agg(
        F.max("a_sent").alias("a_to_b"), F.max("b_sent").alias("b_to_a"), F.array_sort(F.collect_list(F.struct("day", *totals))).alias("days")
    )

    def match(state, day):
        a, b = F.greatest(state["a"], day["a_old"]), F.greatest(state["b"], day["b_old"])
        matched = F.least(day["a_sent"] - a, day["b_sent"] - b)
        return F.struct(*[x.cast(SALES_SUM).alias(n) for n, x in (("a", a + matched), ("b", b + matched), ("crossed", state["crossed"] + matched))])

    none = F.struct(*[F.lit(0).cast(SALES_SUM).alias(n) for n in ("a", "b", "crossed")])
    both = histories.where("a_to_b > 0 AND b_to_a > 0").withColumn("crossed", F.aggregate("days", none, match)["crossed"])
    return both.join(t.product_master.select("product", "description"), "product", "left").select(*pair, "description", "a_to_b", "b_to_a", "crossed")


# ---------------------------------------------------------------- reference SQL (DuckDB)

JOB_TITLE_COST_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + "," + TIMECARD_SQL_CTES + r""",
titled AS (
  SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, CASE warehouse WHEN 'SP' THEN 'HA' ELSE warehouse END AS warehouse,
         upper(trim(regexp_replace(job_title, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS job_title, total_hours, pay_rate_amount
  FROM tc_clean),
paid_weeks AS (SELECT week_start, warehouse, SUM(pay_rate_amount) AS pay FROM titled GROUP BY 1, 2 HAVING SUM(pay_rate_amount) > 0),
counted AS (
  SELECT k.acc_year, c.acc_period, k.week_start, k.warehouse, k.all_cases, k.raw_labor_cost, p.pay
  FROM kpis k JOIN paid_weeks p ON p.week_start = k.week_start AND p.warehouse = k.warehouse JOIN cal c ON c.week_start = k.week_start
  WHERE k.acc_year IS NOT NULL AND k.raw_labor_cost IS NOT NULL),
period_cases AS (SELECT acc_year, acc_period, warehouse, SUM(all_cases) AS cases FROM counted GROUP BY 1, 2, 3),
shares AS (
  SELECT c.acc_year, c.acc_period, c.warehouse, t.job_title, SUM(t.total_hours) AS hours, SUM(t.pay_rate_amount) AS pay,
         SUM(c.raw_labor_cost * CAST(t.pay_rate_amount AS DOUBLE) / CAST(c.pay AS DOUBLE)) AS labor_cost
  FROM counted c JOIN titled t ON t.week_start = c.week_start AND t.warehouse = c.warehouse GROUP BY 1, 2, 3, 4)
SELECT s.*, CAST(pay AS DOUBLE) / NULLIF(CAST(hours AS DOUBLE), 0) AS pay_per_hour, labor_cost / NULLIF(p.cases, 0) AS labor_cost_per_case
FROM shares s JOIN period_cases p ON p.acc_year = s.acc_year AND p.acc_period = s.acc_period AND p.warehouse = s.warehouse
"""
