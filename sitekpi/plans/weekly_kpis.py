"""Weekly labor KPI table: sales, payroll and calendar joined into a (week, site) panel.

Pipeline: weekly sales per site -> left join payroll (many-to-one, checked) -> left
join fiscal year -> site PTO cost -> network TOTAL rows -> unit rates -> rounding ->
site labels. The only large shuffle is the first sales aggregation; the rest of the
plan is sized weeks x sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitekpi.config import ReportConfig
from sitekpi.operators.calendar import week_years
from sitekpi.operators.joins import validated_left_join
from sitekpi.operators.kpis import (
    TOTAL_MEASURES,
    WEEKLY_KPI_COLUMNS,
    finish_kpis,
    site_totals,
    unit_rates,
    with_site_pto,
)
from sitekpi.operators.sales import WEEKLY_SALES_EXTRACT_SQL, weekly_sales_extract
from sitekpi.operators.transfers import (
    WEEKLY_TRANSFER_TABLE_SQL,
    daily_transfers,
    outbound_transfer_lines,
    sales_with_transfers,
    weekly_transfer_table,
    weekly_transfers,
)
from sitekpi.session import materialize
from sitekpi.sources.inbox import PAYROLL_SQL_CTES, payroll_history_load
from sitekpi.sources.tables import Tables

TRANSFER_KPI_COLUMNS = [
    "acc_year",
    "week_start",
    "warehouse",
    "cases",
    "transfer_cases",
    "all_cases",
    "sales_per_case",
    "cases_per_hour",
    "raw_labor_cost_per_case",
    "labor_cost_with_pto_per_case",
    "loaded_labor_cost_per_case",
]


def payroll_panel(sales: DataFrame, payroll: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Weekly site sales with payroll (checked many-to-one) and fiscal year attached."""
    panel = validated_left_join(
        sales, payroll.select("week_start", "warehouse", "raw_labor_cost", "raw_labor_hours"),
        ["week_start", "warehouse"], "payroll",
    )
    years = week_years(fiscal_days).select("week_start", "acc_year")
    return panel.join(years, "week_start", "left")


def kpis_from_panel(panel: DataFrame, cfg: ReportConfig, transfer_col: str | None = None) -> DataFrame:
    """PTO cost, TOTAL rows and unit rates of a (week, site) panel, unrounded, site codes kept.

    The site panel is written once (it is weeks x sites rows): the TOTAL rows and the
    site rows are then both read from it, instead of each branch of the union
    re-running the fact aggregation.
    """
    with_pto = materialize(with_site_pto(panel, cfg.pto_factors), "site_panel")
    by = ("acc_year", "week_start")
    measures = (*TOTAL_MEASURES, "labor_cost_with_pto") + ((transfer_col,) if transfer_col else ())
    totals = site_totals(with_pto, measures, by)
    return unit_rates(totals, cfg.loaded_multiplier, transfer_col)


def weekly_labor_kpi_panel(
    t: Tables, cfg: ReportConfig, fact: DataFrame | None = None, inbox: DataFrame | None = None, sales: DataFrame | None = None
) -> DataFrame:
    """The unrounded KPI panel with site codes (SP not yet relabelled).

    With ``cfg.include_transfers`` all_cases also counts the site's outbound transfer
    cases (the panel then carries a transfer_cases column). ``sales`` is the weekly sales
    extract, if there is one already.
    """
    if sales is None:
        sales = weekly_sales_extract(t, cfg, fact=fact)
    if cfg.include_transfers:
        return transfer_adjusted_panel(t, cfg, inbox=inbox, sales=sales)
    payroll = payroll_history_load(inbox if inbox is not None else t.inbox_files)
    return kpis_from_panel(payroll_panel(sales, payroll, t.fiscal_days), cfg)


def weekly_labor_kpis(
    t: Tables, cfg: ReportConfig, fact: DataFrame | None = None, inbox: DataFrame | None = None, sales: DataFrame | None = None
) -> DataFrame:
    """Weekly cases per hour, sales per case and labor cost per case, per site and TOTAL.

    Numbers are rounded to ``cfg.decimals`` places half-to-even; SP is output as HA.
    """
    panel = weekly_labor_kpi_panel(t, cfg, fact=fact, inbox=inbox, sales=sales)
    return finish_kpis(panel, WEEKLY_KPI_COLUMNS, cfg.decimals, cfg.site_labels)


def transfer_table(t: Tables, cfg: ReportConfig) -> DataFrame:
    """The wide weekly outbound transfer table of the report window."""
    weekly = weekly_transfers(daily_transfers(outbound_transfer_lines(t, cfg)), t.dim_time)
    return weekly_transfer_table(weekly, t, cfg)


def transfer_adjusted_panel(
    t: Tables, cfg: ReportConfig, inbox: DataFrame | None = None, sales: DataFrame | None = None
) -> DataFrame:
    """KPI panel whose all_cases counts outbound transfer cases too (unrounded, site codes)."""
    sales = sales_with_transfers(sales if sales is not None else weekly_sales_extract(t, cfg), transfer_table(t, cfg), cfg)
    payroll = payroll_history_load(inbox if inbox is not None else t.inbox_files)
    panel = payroll_panel(sales, payroll, t.fiscal_days)
    return kpis_from_panel(panel, cfg, transfer_col="transfer_cases")


def transfer_adjusted_kpis(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Weekly KPI table with outbound transfer cases counted into all_cases."""
    panel = transfer_adjusted_panel(t, cfg)
    return finish_kpis(panel, TRANSFER_KPI_COLUMNS, cfg.decimals, cfg.site_labels)


def full_transfer_adjusted_kpis(t: Tables, cfg: ReportConfig) -> DataFrame:
    """All weekly KPI columns of the transfer-adjusted table (input of its yearly report)."""
    panel = transfer_adjusted_panel(t, cfg)
    return finish_kpis(panel, WEEKLY_KPI_COLUMNS, cfg.decimals, cfg.site_labels)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _r6(x: str) -> str:
    return f"round_even(CAST({x} AS DOUBLE) * 1e6, 0) / 1e6"


def kpi_sql_ctes(with_transfers: bool = False) -> str:
    """CTEs ``sales``, ``payroll``, ``cal``, ``kpi_panel`` (unrounded, site codes) and ``kpis``.

    With transfers, sales rows carry the site's outbound transfer cases (unpivoted
    from the wide weekly table), all_cases counts them and ``kpis`` has a
    transfer_cases column.
    """
    if with_transfers:
        sales = f"""sales_only AS ({WEEKLY_SALES_EXTRACT_SQL}),
wide AS ({WEEKLY_TRANSFER_TABLE_SQL}),
long AS (SELECT week_start, 'SP' AS warehouse, transfer_cases_HA AS transfer_cases FROM wide
         UNION ALL SELECT week_start, 'JA', transfer_cases_JA FROM wide
         UNION ALL SELECT week_start, 'ML', transfer_cases_ML FROM wide
         UNION ALL SELECT week_start, 'LX', transfer_cases_LX FROM wide
         UNION ALL SELECT week_start, 'WA', transfer_cases_WA FROM wide),
sales AS (SELECT s.week_start, s.warehouse, s.sales, s.cases, l.transfer_cases
          FROM sales_only s LEFT JOIN long l ON l.week_start = s.week_start AND l.warehouse = s.warehouse)"""
        tc, tc_sum, tc_all = "s.transfer_cases", "COALESCE(SUM(transfer_cases), 0)", " + CAST(COALESCE(transfer_cases, 0) AS DOUBLE)"
    else:
        sales = f"sales AS ({WEEKLY_SALES_EXTRACT_SQL})"
        tc, tc_sum, tc_all = "CAST(NULL AS DECIMAL(38,4))", "CAST(NULL AS DECIMAL(38,4))", ""
    return PAYROLL_SQL_CTES + f""",
{sales},
cal AS (SELECT DISTINCT week_start, acc_year, acc_week_number, acc_period FROM fiscal_days WHERE week_day_number = 1),
site_panel AS (
  SELECT c.acc_year, s.week_start, s.warehouse, s.sales, s.cases, p.raw_labor_cost, p.raw_labor_hours,
         CAST(p.raw_labor_cost AS DOUBLE) * CASE s.warehouse WHEN 'LX' THEN 1.08 WHEN 'WA' THEN 1.11
           WHEN 'JA' THEN 1.09 WHEN 'ML' THEN 1.10 WHEN 'SP' THEN 1.06 END AS labor_cost_with_pto,
         {tc} AS transfer_cases
  FROM sales s
  LEFT JOIN payroll p ON p.week_start = s.week_start AND p.warehouse = s.warehouse
  LEFT JOIN cal c ON c.week_start = s.week_start),
kpi_base AS (
  SELECT * FROM site_panel
  UNION ALL
  SELECT acc_year, week_start, 'TOTAL', COALESCE(SUM(sales), 0), COALESCE(SUM(cases), 0),
         COALESCE(SUM(raw_labor_cost), 0), COALESCE(SUM(raw_labor_hours), 0), COALESCE(SUM(labor_cost_with_pto), 0),
         {tc_sum}
  FROM site_panel WHERE acc_year IS NOT NULL GROUP BY acc_year, week_start),
kpi_panel AS (
  SELECT acc_year, week_start, warehouse, CAST(COALESCE(cases, 0) AS DOUBLE){tc_all} AS all_cases, cases, sales,
         raw_labor_hours, raw_labor_cost, labor_cost_with_pto, labor_cost_with_pto * 1.45 AS loaded_labor_cost,
         transfer_cases
  FROM kpi_base),
kpis AS (
  SELECT acc_year, week_start, CASE warehouse WHEN 'SP' THEN 'HA' ELSE warehouse END AS warehouse,
         {_r6('all_cases')} AS all_cases, {_r6('cases')} AS cases, {_r6('sales')} AS sales,
         {_r6('CAST(sales AS DOUBLE) / NULLIF(all_cases, 0)')} AS sales_per_case,
         {_r6('raw_labor_hours')} AS raw_labor_hours,
         {_r6('all_cases / NULLIF(CAST(raw_labor_hours AS DOUBLE), 0)')} AS cases_per_hour,
         {_r6('raw_labor_cost')} AS raw_labor_cost,
         {_r6('CAST(raw_labor_cost AS DOUBLE) / NULLIF(all_cases, 0)')} AS raw_labor_cost_per_case,
         {_r6('labor_cost_with_pto')} AS labor_cost_with_pto,
         {_r6('labor_cost_with_pto / NULLIF(all_cases, 0)')} AS labor_cost_with_pto_per_case,
         {_r6('loaded_labor_cost')} AS loaded_labor_cost,
         {_r6('loaded_labor_cost / NULLIF(all_cases, 0)')} AS loaded_labor_cost_per_case,
         {_r6('transfer_cases')} AS transfer_cases
  FROM kpi_panel)"""


WEEKLY_KPI_SQL_CTES = kpi_sql_ctes()
TRANSFER_KPI_SQL_CTES = kpi_sql_ctes(with_transfers=True)

_KPI_COLUMNS_SQL = ", ".join(WEEKLY_KPI_COLUMNS)

WEEKLY_LABOR_KPIS_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + f" SELECT {_KPI_COLUMNS_SQL} FROM kpis"

TRANSFER_ADJUSTED_KPIS_SQL = "WITH " + TRANSFER_KPI_SQL_CTES + f" SELECT {', '.join(TRANSFER_KPI_COLUMNS)} FROM kpis"

SALES_WITH_TRANSFERS_SQL = "WITH " + TRANSFER_KPI_SQL_CTES + """
SELECT week_start, warehouse, sales, cases, transfer_cases FROM sales"""

CSV_SINK_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + " SELECT acc_year, week_start, warehouse, raw_labor_cost_per_case FROM kpis"

TABLE_PROFILE_SQL = "WITH " + WEEKLY_KPI_SQL_CTES + " " + " UNION ALL ".join(
    f"SELECT {grp} AS warehouse, '{c}' AS column_name, '{ty}' AS data_type, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT({c}) AS BIGINT) AS non_null FROM kpis{' GROUP BY warehouse' if grp == 'warehouse' else ''}"
    for grp in ("warehouse", "'ALL'")
    for c, ty in [("acc_year", "int"), ("week_start", "date"), ("warehouse", "string")]
    + [(c, "double") for c in WEEKLY_KPI_COLUMNS[3:]]
)
