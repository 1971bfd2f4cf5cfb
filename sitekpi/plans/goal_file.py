"""Next year's goal file from this year's actual labor cost per case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitekpi.config import TOTAL, ReportConfig
from sitekpi.functions.numeric import safe_ratio
from sitekpi.functions.text import unlabel_sites
from sitekpi.operators.calendar import week_years
from sitekpi.plans.weekly_kpis import WEEKLY_KPI_SQL_CTES
from sitekpi.sources.inbox import GOAL_METRICS

# The cost that each goal is made from.
COSTS = {f"{c}_per_case_goal": c for c in ("raw_labor_cost", "labor_cost_with_pto", "loaded_labor_cost")}


def next_year_goals(kpis: DataFrame, fiscal_days: DataFrame, cfg: ReportConfig, acc_year: int) -> DataFrame:
    """Goals per case for the fiscal periods after ``acc_year``, per site and TOTAL, from that year's actual costs.

    Only weeks with a cost count towards it, so missing payroll doesn't lower a goal. Goals
    start with the same period of the next year; a period that the calendar doesn't have yet gives none.
    """
    weeks = week_years(fiscal_days)
    starts = weeks.where(F.col("acc_year") == acc_year + 1).groupBy("acc_period").agg(F.min("week_start").alias("period_start"))
    sites = kpis.where((F.col("acc_year") == acc_year) & (F.col("warehouse") != TOTAL)).join(weeks.select("week_start", "acc_period"), "week_start")
    site = F.explode(F.array(unlabel_sites(F.col("warehouse"), cfg.site_labels), F.lit(TOTAL))).alias("warehouse")
    rows = sites.select("acc_period", site, "all_cases", *COSTS.values())
    goals = [
        F.round(safe_ratio(F.sum(cost), F.sum(F.when(F.col(cost).isNotNull(), F.col("all_cases")))), 2).alias(goal)
        for goal, cost in COSTS.items()
    ]
    return rows.groupBy("acc_period", "warehouse").agg(*goals).join(starts, "acc_period").select("period_start", "warehouse", *COSTS)


def write_goal_file(goals: DataFrame, path: str) -> None:
    """Write ``goals`` into the new folder ``path`` as one JSON object: period start, then site, then metric, with numbers as text."""
    metrics = [x for name, goal in GOAL_METRICS.items() for x in (F.lit(name), F.col(goal).cast("decimal(28,2)").cast("string"))]
    values = F.map_filter(F.create_map(*metrics), lambda _, v: v.isNotNull())

    def entries(key, value):
        return F.map_from_entries(F.array_sort(F.collect_list(F.struct(key, value)), lambda x, y: F.when(x["key"] < y["key"], -1).otherwise(1)))

    label = F.col("period_start").cast("string").alias("key")
    periods = goals.groupBy("period_start").agg(entries(F.col("warehouse").alias("key"), values.alias("value")).alias("value"))
    periods.agg(F.to_json(entries(label, F.col("value"))).alias("value")).coalesce(1).write.text(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NEXT_YEAR_GOALS_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + """,
starts AS (SELECT acc_period, MIN(week_start) AS period_start FROM cal WHERE acc_year = 2026 GROUP BY 1),
actual AS (
  SELECT s.period_start, CASE k.warehouse WHEN 'HA' THEN 'SP' ELSE k.warehouse END AS warehouse, k.all_cases, k.raw_labor_cost, k.labor_cost_with_pto, k.loaded_labor_cost
  FROM kpis k JOIN cal c ON c.week_start = k.week_start JOIN starts s ON s.acc_period = c.acc_period
  WHERE k.acc_year = 2025 AND k.warehouse <> 'TOTAL'),
every AS (SELECT * FROM actual UNION ALL SELECT * REPLACE ('TOTAL' AS warehouse) FROM actual)
SELECT period_start, warehouse, """ + ", ".join(
    f"round(SUM({cost}) / NULLIF(SUM(all_cases) FILTER ({cost} IS NOT NULL), 0), 2) AS {goal}" for goal, cost in COSTS.items()
) + " FROM every GROUP BY 1, 2"
