"""Figures completed for what has not arrived yet: late sales rows and missing payroll."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitekpi.config import TOTAL, ReportConfig
from sitekpi.functions.numeric import safe_ratio
from sitekpi.functions.text import relabel_sites
from sitekpi.operators.report import ytd_summary
from sitekpi.operators.sales import SALES_SUM, kept_sales
from sitekpi.plans.annual_report import REPORT_SQL_CTES, annual_goal_report
from sitekpi.plans.weekly_kpis import WEEKLY_KPI_SQL_CTES, weekly_labor_kpis
from sitekpi.session import materialize
from sitekpi.sources.inbox import GOALS_SQL_CTES, payroll_history_load
from sitekpi.sources.tables import Tables
from sitekpi.sources.timecards import TIMECARD_SQL_CTES, timecard_cleaning, timecard_weekly_labor

# Days from the start of a week to its first count, which takes in four days after its end.
FIRST_COUNT = 11


def _weeks_since_first_count(day: Column) -> Column:
    return F.floor((F.datediff(day, "week_start") - FIRST_COUNT) / 7).cast("int")


def final_cases_estimate(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Cases of each week and site so far, and what they should come to once late rows are in.

    A week is counted 11 days after it starts (stage 0) and every 7 days from then on, through
    the end of ``cfg.as_of`` (UTC). What a site's older weeks gained from one stage to the next
    is expected of its younger ones. The facts are summed by stage of arrival once;
    everything after that has weeks x sites x stages rows.
    """
    end = cfg.as_of + dt.timedelta(days=1)
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    fact = t.fact_sales.where(F.col("loaded_at") < F.lit(dt.datetime.combine(end, dt.time(), dt.timezone.utc)))
    stage = F.greatest(_weeks_since_first_count(arrived) + 1, F.lit(0))
    sums = materialize(kept_sales(t, cfg, extra={"stage": stage}, fact=fact).select("week_start", "warehouse", "stage", "cases"), "cases_by_stage")

    week = ("week_start", "warehouse")
    last = _weeks_since_first_count(F.lit(end))
    stages = sums.select(*week).distinct().select(*week, last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("stage"))
    in_order = Window.partitionBy(*week).orderBy("stage")
    counted = stages.join(sums, [*week, "stage"], "left").withColumn("counted", F.coalesce(F.sum("cases").over(in_order), F.lit(0)))
    counted = materialize(counted.withColumn("next", F.lead("counted").over(in_order)), "counted_cases")

    growth = counted.where(F.col("next").isNotNull()).groupBy("warehouse", "stage").agg(F.sum("counted").alias("before"), F.sum("next").alias("after"))
    growth = growth.select("warehouse", "stage", F.when(F.col("before") > 0, safe_ratio(F.col("after"), F.col("before"))).otherwise(1.0).alias("factor"))
    growth = growth.groupBy("warehouse").agg(F.collect_list(F.struct("stage", "factor")).alias("steps"))
    still = F.aggregate(F.array_sort(F.filter("steps", lambda s: s["stage"] >= F.col("stage"))), F.lit(1.0), lambda x, s: x * s["factor"])

    cost = payroll_history_load(t.inbox_files).select(*week, "raw_labor_cost")
    rows = counted.where("stage = last").join(growth, "warehouse", "left").join(cost, list(week), "left")
    rows = rows.withColumn("expected_cases", F.col("counted").cast("double") * F.coalesce(still, F.lit(1.0)))
    return rows.select(
        *week,
        "stage",
        F.col("counted").cast(SALES_SUM).alias("cases_so_far"),
        "expected_cases",
        safe_ratio(F.col("raw_labor_cost"), F.col("counted")).alias("cost_per_case_so_far"),
        safe_ratio(F.col("raw_labor_cost"), F.col("expected_cases")).alias("expected_cost_per_case"),
    )


def missing_payroll(kpis: DataFrame, timecards: DataFrame) -> DataFrame:
    """Estimated labor cost of every site week without payroll: acc_year, week_start, warehouse, estimate.

    Timecard pay is scaled by what the site's payroll comes to per paid amount in weeks that
    have both; without timecards, the site's labor cost per case is used; without any, 0.
    """
    weeks = kpis.where(F.col("warehouse") != TOTAL).join(timecards.select("week_start", "warehouse", "total_pay"), ["week_start", "warehouse"], "left")
    cost, pay = F.col("raw_labor_cost"), F.col("total_pay")
    paid, known = cost.isNotNull() & pay.isNotNull(), cost.isNotNull()
    rates = weeks.groupBy("warehouse").agg(
        safe_ratio(F.sum(F.when(paid, cost)), F.sum(F.when(paid, pay))).alias("per_pay"),
        safe_ratio(F.sum(cost), F.sum(F.when(known, F.col("all_cases")))).alias("per_case"),
    )
    estimate = F.coalesce(pay.cast("double") * F.col("per_pay"), F.col("all_cases") * F.col("per_case"), F.lit(0.0))
    return weeks.where(~known).join(rates, "warehouse").select("acc_year", "week_start", "warehouse", estimate.alias("estimate"))


def ytd_cost_completed(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Year-to-date labor cost per case as reported, and with missing payroll estimated, each against the goal."""
    kpis = materialize(weekly_labor_kpis(t, cfg), "weekly_kpis")
    labor = timecard_weekly_labor(timecard_cleaning(t.timecard_lines))
    gaps = missing_payroll(kpis, labor.withColumn("warehouse", relabel_sites(F.col("warehouse"), cfg.site_labels)))
    per_site = F.explode(F.array("warehouse", F.lit(TOTAL))).alias("warehouse")
    gaps = gaps.select("acc_year", per_site, "estimate").groupBy("acc_year", "warehouse").agg(F.count("*").alias("gaps"), F.sum("estimate").alias("estimate"))

    report = annual_goal_report(kpis, t, cfg, ordered=False)
    ytd = ytd_summary(report.where("row_type = 'WEEK' AND acc_year IS NOT NULL")).join(gaps, ["acc_year", "warehouse"], "left")
    estimated = F.coalesce("estimate", F.lit(0.0))
    reported, goal = F.col("reported_cost_per_case"), F.col("goal")

    def status(cost: Column) -> Column:
        return F.when(cost > goal, "over").when(cost <= goal, "met")

    rows = ytd.select(
        "acc_year",
        "warehouse",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        estimated.alias("estimated_cost"),
        F.col("raw_labor_cost_per_case").alias("reported_cost_per_case"),
        safe_ratio(F.col("raw_labor_cost") + estimated, F.col("all_cases")).alias("completed_cost_per_case"),
        F.col("raw_labor_cost_per_case_goal").alias("goal"),
    )
    return rows.withColumns({"reported_status": status(reported), "completed_status": status(F.col("completed_cost_per_case"))})


# ---------------------------------------------------------------- reference SQL (DuckDB)

FINAL_CASES_ESTIMATE_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + """,
kept AS (
  SELECT t.sunday_saturdayweekstart AS week_start, w.warehouse, f.loaded_at, COALESCE(f.shipquantitycseq, 0) AS cases
  FROM fact_sales f JOIN dim_time t USING (time_key) JOIN dim_warehouses w USING (warehouse_key) JOIN dim_customers c USING (customer_key)
  WHERE t.sunday_saturdayweekstart BETWEEN DATE '2024-12-29' AND DATE '2026-01-11' AND w.warehouse IN ('JA', 'LX', 'ML', 'SP', 'WA')
    AND c.customer_name NOT IN ('INVENTORY ADJUSTMENTS', 'CROSS DOCK - TRANSIT') AND f.loaded_at < TIMESTAMPTZ '2026-01-22 00:00:00+00'),
stages AS (
  SELECT week_start, warehouse, unnest(range(0, (DATE '2026-01-22' - week_start - 11) // 7 + 1)) AS k FROM (SELECT DISTINCT week_start, warehouse FROM kept)),
counts AS (
  SELECT s.week_start, s.warehouse, s.k,
         COALESCE(SUM(f.cases) FILTER (f.loaded_at < CAST(s.week_start + CAST(11 + 7 * s.k AS INTEGER) AS TIMESTAMP) AT TIME ZONE 'UTC'), 0) AS cases
  FROM stages s JOIN kept f ON f.week_start = s.week_start AND f.warehouse = s.warehouse GROUP BY 1, 2, 3),
growth AS (
  SELECT a.warehouse, a.k, CASE WHEN SUM(a.cases) > 0 THEN CAST(SUM(b.cases) AS DOUBLE) / CAST(SUM(a.cases) AS DOUBLE) ELSE 1 END AS factor
  FROM counts a JOIN counts b ON b.week_start = a.week_start AND b.warehouse = a.warehouse AND b.k = a.k + 1 GROUP BY 1, 2),
latest AS (SELECT * FROM counts WHERE k = (DATE '2026-01-22' - week_start - 11) // 7),
expected AS (
  SELECT l.week_start, l.warehouse, l.k, l.cases, CAST(l.cases AS DOUBLE) * COALESCE(product(g.factor), 1) AS expected
  FROM latest l LEFT JOIN growth g ON g.warehouse = l.warehouse AND g.k >= l.k GROUP BY 1, 2, 3, 4)
SELECT e.week_start, e.warehouse, e.k AS stage, e.cases AS cases_so_far, e.expected AS expected_cases,
       CAST(p.raw_labor_cost AS DOUBLE) / NULLIF(CAST(e.cases AS DOUBLE), 0) AS cost_per_case_so_far,
       CAST(p.raw_labor_cost AS DOUBLE) / NULLIF(e.expected, 0) AS expected_cost_per_case
FROM expected e LEFT JOIN payroll p ON p.week_start = e.week_start AND p.warehouse = e.warehouse
"""

YTD_COST_COMPLETED_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + "," + GOALS_SQL_CTES + REPORT_SQL_CTES + "," + TIMECARD_SQL_CTES + """,
both_inputs AS (
  SELECT k.acc_year, k.warehouse, k.all_cases, k.raw_labor_cost AS cost, CAST(l.total_pay AS DOUBLE) AS pay
  FROM kpis k LEFT JOIN tc_weekly l ON l.week_start = k.week_start AND CASE l.warehouse WHEN 'SP' THEN 'HA' ELSE l.warehouse END = k.warehouse
  WHERE k.warehouse <> 'TOTAL'),
site_rates AS (
  SELECT warehouse, SUM(cost) FILTER (pay IS NOT NULL) / NULLIF(SUM(pay) FILTER (cost IS NOT NULL), 0) AS per_pay,
         SUM(cost) / NULLIF(SUM(all_cases) FILTER (cost IS NOT NULL), 0) AS per_case
  FROM both_inputs GROUP BY 1),
gaps AS (
  SELECT b.acc_year, b.warehouse, COALESCE(b.pay * r.per_pay, b.all_cases * r.per_case, 0) AS estimate
  FROM both_inputs b JOIN site_rates r ON r.warehouse = b.warehouse WHERE b.cost IS NULL),
completed AS (
  SELECT y.acc_year, y.warehouse, COUNT(g.estimate) AS gaps, COALESCE(SUM(g.estimate), 0) AS estimated_cost,
         y.raw_labor_cost_per_case AS reported_cost_per_case,
         (y.raw_labor_cost + COALESCE(SUM(g.estimate), 0)) / NULLIF(y.all_cases, 0) AS completed_cost_per_case,
         y.raw_labor_cost_per_case_goal AS goal
  FROM ytd y LEFT JOIN gaps g ON g.acc_year = y.acc_year AND y.warehouse IN (g.warehouse, 'TOTAL')
  WHERE y.acc_year IS NOT NULL GROUP BY y.acc_year, y.warehouse, y.raw_labor_cost, y.all_cases, y.raw_labor_cost_per_case, y.raw_labor_cost_per_case_goal)
SELECT *, CASE WHEN reported_cost_per_case > goal THEN 'over' WHEN reported_cost_per_case <= goal THEN 'met' END AS reported_status,
       CASE WHEN completed_cost_per_case > goal THEN 'over' WHEN completed_cost_per_case <= goal THEN 'met' END AS completed_status
FROM completed
"""
