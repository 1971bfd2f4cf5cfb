"""Yearly goal report: weekly KPI rows with goals and status, plus year-to-date rows.

Per fiscal year the goal policy decides where goals come from: ``plan`` years read
the goal files (expanded to weeks), ``prior_year`` years take the same site's actual
costs of the same fiscal week one year earlier, other years have none. TOTAL goals
are then the case-weighted mean of site goals, plan goals are rescaled from sale
cases to all cases, and a YTD row per (year, site) closes each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitekpi.config import ReportConfig
from sitekpi.operators.calendar import fiscal_year_bounds, week_years
from sitekpi.operators.goals import (
    GOAL_COLUMNS,
    attach_plan_goals,
    attach_prior_year_goals,
    expand_goals_weekly,
    prior_year_goal_rows,
    rescale_goals,
    weighted_total_goals,
    with_goal_columns,
)
from sitekpi.operators.report import REPORT_COLUMNS, report_order, require_columns, with_ytd_rows
from sitekpi.session import materialize
from sitekpi.plans.weekly_kpis import TRANSFER_KPI_SQL_CTES, WEEKLY_KPI_SQL_CTES
from sitekpi.sources.inbox import GOALS_SQL_CTES, goals_json
from sitekpi.sources.tables import Tables

# Weight of the TOTAL goal per goal policy: plan goals are per sale case, prior-year
# goals come from actuals that are per case of all cases.
POLICY_WEIGHT = {"plan": "cases", "prior_year": "all_cases"}

KPI_KEYS = ("acc_year", "week_start", "warehouse")


def goals_history_load(inbox: DataFrame) -> DataFrame:
    """Dated goals expanded from period anchors to one row per (week, site)."""
    dated = goals_json(inbox).filter(F.col("grain") == "period")
    return materialize(expand_goals_weekly(dated))


def goal_panel(kpis: DataFrame, t: Tables, cfg: ReportConfig) -> DataFrame:
    """KPI rows with the site goals of each year's policy and recomputed TOTAL goals.

    Plan-year goals are not yet rescaled (see :func:`rescale_plan_goals`).
    """
    require_columns(kpis, KPI_KEYS, "KPI table")
    panel = with_goal_columns(kpis)
    plan_years = [y for y, p in cfg.goal_policy.items() if p == "plan"]
    prior_years = [y for y, p in cfg.goal_policy.items() if p == "prior_year"]
    if plan_years:
        weekly_goals = goals_history_load(t.inbox_files)
        bounds = fiscal_year_bounds(t.fiscal_days)
        for y in plan_years:
            panel = attach_plan_goals(panel, weekly_goals, y, bounds, cfg.site_labels)
    if prior_years:
        numbers = week_years(t.fiscal_days)
        for y in prior_years:
            panel = attach_prior_year_goals(panel, numbers, y)
    weight = F.lit(None).cast("double")
    for y, policy in cfg.goal_policy.items():
        if policy in POLICY_WEIGHT:
            weight = F.when(F.col("acc_year") == y, F.col(POLICY_WEIGHT[policy])).otherwise(weight)
    return weighted_total_goals(panel, weight)


def rescale_plan_goals(panel: DataFrame, cfg: ReportConfig) -> DataFrame:
    for y, policy in cfg.goal_policy.items():
        if policy == "plan":
            panel = rescale_goals(panel, y)
    return panel


def annual_goal_report(kpis: DataFrame, t: Tables, cfg: ReportConfig, ordered: bool = True) -> DataFrame:
    """Per fiscal year and site: WEEK rows with goals and status plus one YTD row."""
    panel = rescale_plan_goals(goal_panel(kpis, t, cfg), cfg)
    report = with_ytd_rows(panel).select(*REPORT_COLUMNS)
    return report_order(report) if ordered else report


def weighted_total_goal_rows(kpis: DataFrame, t: Tables, cfg: ReportConfig, acc_year: int) -> DataFrame:
    """TOTAL goals of one plan year's weeks: case-weighted site goals over TOTAL's cases."""
    weekly_goals = goals_history_load(t.inbox_files)
    bounds = fiscal_year_bounds(t.fiscal_days)
    panel = attach_plan_goals(with_goal_columns(kpis.filter(F.col("acc_year") == acc_year)), weekly_goals, acc_year, bounds, cfg.site_labels)
    out = weighted_total_goals(panel, F.col("cases"))
    return out.filter(F.col("warehouse") == "TOTAL").select("week_start", *GOAL_COLUMNS)


def prior_year_goals(kpis: DataFrame, t: Tables, acc_year: int) -> DataFrame:
    """Goals of ``acc_year`` weeks from the prior year's actual costs, by fiscal week number."""
    return prior_year_goal_rows(kpis, week_years(t.fiscal_days), acc_year)


# ---------------------------------------------------------------- reference SQL (DuckDB)

GOALS_HISTORY_LOAD_SQL = "WITH " + GOALS_SQL_CTES + """
SELECT week_start, warehouse, period_start, raw_labor_cost_per_case_goal, labor_cost_with_pto_per_case_goal,
       loaded_labor_cost_per_case_goal
FROM goal_weeks"""

GOAL_PERIODS_SQL = "WITH " + GOALS_SQL_CTES + """
SELECT period_start, ANY_VALUE(period_end_excl) AS period_end_excl,
       CAST(COUNT(DISTINCT week_start) AS BIGINT) AS weeks, CAST(COUNT(DISTINCT warehouse) AS BIGINT) AS sites
FROM goal_weeks GROUP BY 1"""


def _goal_cols(expr: str) -> str:
    return ", ".join(expr.format(i=i) for i in (1, 2, 3))


# CTEs of the yearly report over a ``kpis`` CTE: plan goals for 2025 (clipped to the
# fiscal year, SP goals serving HA), prior-year goals for 2026, TOTAL goals weighted
# by cases (2025) or all_cases (2026), 2025 goals rescaled by cases / all_cases,
# then one YTD row per (year, site) and the statuses.
REPORT_SQL_CTES = """,
bounds AS (SELECT acc_year, MIN(date) AS start, MAX(date) + 1 AS end_excl FROM fiscal_days GROUP BY 1),
plan AS (
  SELECT g.week_start, CASE g.warehouse WHEN 'SP' THEN 'HA' ELSE g.warehouse END AS warehouse,
         g.raw_labor_cost_per_case_goal AS g1, g.labor_cost_with_pto_per_case_goal AS g2,
         g.loaded_labor_cost_per_case_goal AS g3
  FROM goal_weeks g JOIN bounds b ON b.acc_year = 2025 AND g.week_start >= b.start AND g.week_start < b.end_excl),
numbered AS (SELECT k.*, c.acc_week_number FROM kpis k LEFT JOIN cal c ON c.week_start = k.week_start),
prior AS (
  SELECT cur.week_start, cur.warehouse, p.raw_labor_cost_per_case AS g1, p.labor_cost_with_pto_per_case AS g2,
         p.loaded_labor_cost_per_case AS g3
  FROM numbered cur JOIN numbered p
    ON p.warehouse = cur.warehouse AND p.acc_week_number = cur.acc_week_number AND p.acc_year = 2025
  WHERE cur.acc_year = 2026),
site_goals AS (
  SELECT k.*,
         CASE k.acc_year WHEN 2025 THEN pl.g1 WHEN 2026 THEN pr.g1 END AS g1,
         CASE k.acc_year WHEN 2025 THEN pl.g2 WHEN 2026 THEN pr.g2 END AS g2,
         CASE k.acc_year WHEN 2025 THEN pl.g3 WHEN 2026 THEN pr.g3 END AS g3,
         CASE k.acc_year WHEN 2025 THEN k.cases WHEN 2026 THEN k.all_cases END AS wt
  FROM kpis k
  LEFT JOIN plan pl ON pl.week_start = k.week_start AND pl.warehouse = k.warehouse
  LEFT JOIN prior pr ON pr.week_start = k.week_start AND pr.warehouse = k.warehouse),
week_tot AS (
  SELECT acc_year, week_start, """ + _goal_cols(
    "SUM(wt * g{i}) FILTER (WHERE warehouse <> 'TOTAL' AND g{i} IS NOT NULL) AS n{i}, "
    "COUNT(g{i}) FILTER (WHERE warehouse <> 'TOTAL') AS c{i}"
) + """
  FROM site_goals GROUP BY 1, 2),
weighted AS (
  SELECT s.*, """ + _goal_cols(
    "CASE WHEN s.warehouse = 'TOTAL' THEN CASE WHEN t.c{i} > 0 THEN t.n{i} / NULLIF(s.wt, 0) END ELSE s.g{i} END AS w{i}"
) + """
  FROM site_goals s LEFT JOIN week_tot t ON t.acc_year = s.acc_year AND t.week_start = s.week_start),
week_rows AS (
  SELECT acc_year, warehouse, 'WEEK' AS row_type, week_start, all_cases, cases, sales, sales_per_case,
         raw_labor_hours, cases_per_hour, raw_labor_cost, raw_labor_cost_per_case, labor_cost_with_pto,
         labor_cost_with_pto_per_case, loaded_labor_cost, loaded_labor_cost_per_case,
         CASE WHEN acc_year = 2025 THEN w1 * (cases / NULLIF(all_cases, 0)) ELSE w1 END AS raw_labor_cost_per_case_goal,
         CASE WHEN acc_year = 2025 THEN w2 * (cases / NULLIF(all_cases, 0)) ELSE w2 END AS labor_cost_with_pto_per_case_goal,
         CASE WHEN acc_year = 2025 THEN w3 * (cases / NULLIF(all_cases, 0)) ELSE w3 END AS loaded_labor_cost_per_case_goal
  FROM weighted),
ytd_sums AS (
  SELECT acc_year, warehouse,
         COALESCE(SUM(all_cases), 0) AS all_cases, COALESCE(SUM(cases), 0) AS cases, COALESCE(SUM(sales), 0) AS sales,
         COALESCE(SUM(raw_labor_hours), 0) AS raw_labor_hours, COALESCE(SUM(raw_labor_cost), 0) AS raw_labor_cost,
         COALESCE(SUM(labor_cost_with_pto), 0) AS labor_cost_with_pto,
         COALESCE(SUM(loaded_labor_cost), 0) AS loaded_labor_cost,
         SUM(all_cases * raw_labor_cost_per_case_goal) FILTER (WHERE all_cases IS NOT NULL AND raw_labor_cost_per_case_goal IS NOT NULL)
           / NULLIF(SUM(all_cases) FILTER (WHERE all_cases IS NOT NULL AND raw_labor_cost_per_case_goal IS NOT NULL), 0)
           AS raw_labor_cost_per_case_goal,
         SUM(all_cases * labor_cost_with_pto_per_case_goal) FILTER (WHERE all_cases IS NOT NULL AND labor_cost_with_pto_per_case_goal IS NOT NULL)
           / NULLIF(SUM(all_cases) FILTER (WHERE all_cases IS NOT NULL AND labor_cost_with_pto_per_case_goal IS NOT NULL), 0)
           AS labor_cost_with_pto_per_case_goal,
         SUM(all_cases * loaded_labor_cost_per_case_goal) FILTER (WHERE all_cases IS NOT NULL AND loaded_labor_cost_per_case_goal IS NOT NULL)
           / NULLIF(SUM(all_cases) FILTER (WHERE all_cases IS NOT NULL AND loaded_labor_cost_per_case_goal IS NOT NULL), 0)
           AS loaded_labor_cost_per_case_goal
  FROM week_rows GROUP BY 1, 2),
ytd AS (
  SELECT acc_year, warehouse, all_cases, cases, sales, raw_labor_hours, raw_labor_cost, labor_cost_with_pto,
         loaded_labor_cost, sales / NULLIF(all_cases, 0) AS sales_per_case,
         all_cases / NULLIF(raw_labor_hours, 0) AS cases_per_hour,
         raw_labor_cost / NULLIF(all_cases, 0) AS raw_labor_cost_per_case,
         labor_cost_with_pto / NULLIF(all_cases, 0) AS labor_cost_with_pto_per_case,
         loaded_labor_cost / NULLIF(all_cases, 0) AS loaded_labor_cost_per_case,
         raw_labor_cost_per_case_goal, labor_cost_with_pto_per_case_goal, loaded_labor_cost_per_case_goal
  FROM ytd_sums),
report_rows AS (
  SELECT * FROM week_rows
  UNION ALL
  SELECT acc_year, warehouse, 'YTD', CAST(NULL AS DATE), all_cases, cases, sales, sales_per_case, raw_labor_hours,
         cases_per_hour, raw_labor_cost, raw_labor_cost_per_case, labor_cost_with_pto, labor_cost_with_pto_per_case,
         loaded_labor_cost, loaded_labor_cost_per_case, raw_labor_cost_per_case_goal,
         labor_cost_with_pto_per_case_goal, loaded_labor_cost_per_case_goal
  FROM ytd),
report AS (
  SELECT acc_year, warehouse, row_type, week_start, all_cases, cases, sales, sales_per_case, raw_labor_hours,
         cases_per_hour, raw_labor_cost, raw_labor_cost_per_case, labor_cost_with_pto, labor_cost_with_pto_per_case,
         loaded_labor_cost, loaded_labor_cost_per_case,
         raw_labor_cost_per_case_goal,
         CASE WHEN raw_labor_cost_per_case > raw_labor_cost_per_case_goal THEN 'over'
              WHEN raw_labor_cost_per_case <= raw_labor_cost_per_case_goal THEN 'met' END AS raw_labor_cost_per_case_status,
         labor_cost_with_pto_per_case_goal,
         CASE WHEN labor_cost_with_pto_per_case > labor_cost_with_pto_per_case_goal THEN 'over'
              WHEN labor_cost_with_pto_per_case <= labor_cost_with_pto_per_case_goal THEN 'met' END
           AS labor_cost_with_pto_per_case_status,
         loaded_labor_cost_per_case_goal,
         CASE WHEN loaded_labor_cost_per_case > loaded_labor_cost_per_case_goal THEN 'over'
              WHEN loaded_labor_cost_per_case <= loaded_labor_cost_per_case_goal THEN 'met' END
           AS loaded_labor_cost_per_case_status
  FROM report_rows)"""

ANNUAL_GOAL_REPORT_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + "," + GOALS_SQL_CTES + REPORT_SQL_CTES + " SELECT * FROM report"

YTD_SUMMARY_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + "," + GOALS_SQL_CTES + REPORT_SQL_CTES + " SELECT * FROM ytd"

GOAL_STATUS_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + "," + GOALS_SQL_CTES + REPORT_SQL_CTES + """
SELECT acc_year, warehouse, row_type, week_start, m.measure, m.actual, m.goal,
       CASE WHEN m.actual > m.goal THEN 'over' WHEN m.actual <= m.goal THEN 'met' END AS status
FROM report,
LATERAL (VALUES ('raw_labor_cost_per_case', raw_labor_cost_per_case, raw_labor_cost_per_case_goal),
                ('labor_cost_with_pto_per_case', labor_cost_with_pto_per_case, labor_cost_with_pto_per_case_goal),
                ('loaded_labor_cost_per_case', loaded_labor_cost_per_case, loaded_labor_cost_per_case_goal))
        m(measure, actual, goal)"""

WEIGHTED_TOTAL_GOALS_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + "," + GOALS_SQL_CTES + REPORT_SQL_CTES + """
SELECT week_start, w1 AS raw_labor_cost_per_case_goal, w2 AS labor_cost_with_pto_per_case_goal,
       w3 AS loaded_labor_cost_per_case_goal
FROM weighted WHERE acc_year = 2025 AND warehouse = 'TOTAL'"""

PRIOR_YEAR_GOALS_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + "," + GOALS_SQL_CTES + REPORT_SQL_CTES + """
SELECT n.week_start, n.warehouse, n.acc_week_number, p.g1 AS raw_labor_cost_per_case_goal,
       p.g2 AS labor_cost_with_pto_per_case_goal, p.g3 AS loaded_labor_cost_per_case_goal
FROM numbered n LEFT JOIN prior p ON p.week_start = n.week_start AND p.warehouse = n.warehouse
WHERE n.acc_year = 2026"""

_REPORT_WITH = "WITH " + WEEKLY_KPI_SQL_CTES + "," + GOALS_SQL_CTES + REPORT_SQL_CTES

REPORT_READBACK_SQL = _REPORT_WITH + """
SELECT acc_year, warehouse, row_type, week_start, raw_labor_cost_per_case, raw_labor_cost_per_case_status FROM report"""

PARTITIONED_REPORT_SINK_SQL = _REPORT_WITH + """
SELECT acc_year, warehouse, CAST(COUNT(*) AS BIGINT) AS rows FROM report GROUP BY 1, 2"""

WEEKLY_REFRESH_SQL = _REPORT_WITH + """
SELECT acc_year, warehouse, row_type, week_start, raw_labor_cost_per_case, raw_labor_cost_per_case_goal,
       raw_labor_cost_per_case_status
FROM report"""

TRANSFER_ADJUSTED_REPORT_SQL = "WITH " + TRANSFER_KPI_SQL_CTES + "," + GOALS_SQL_CTES + REPORT_SQL_CTES + """
SELECT acc_year, warehouse, row_type, week_start, all_cases, raw_labor_cost_per_case, raw_labor_cost_per_case_goal,
       raw_labor_cost_per_case_status, loaded_labor_cost_per_case, loaded_labor_cost_per_case_goal,
       loaded_labor_cost_per_case_status
FROM report"""
