"""Weekly panel operators: network totals, unit rates, PTO and loaded labor cost.

The panel is one row per (week, site), so after the sales aggregation everything
here is sized weeks x sites; the operators are still plain DataFrame transforms with
no driver-side loops, so they run unchanged for any number of sites and years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitekpi.config import TOTAL
from sitekpi.functions.numeric import round_half_even, safe_ratio
from sitekpi.functions.text import relabel_sites

TOTAL_MEASURES = ("sales", "cases", "raw_labor_cost", "raw_labor_hours")

WEEKLY_KPI_COLUMNS = [
    "acc_year",
    "week_start",
    "warehouse",
    "all_cases",
    "cases",
    "sales",
    "sales_per_case",
    "raw_labor_hours",
    "cases_per_hour",
    "raw_labor_cost",
    "raw_labor_cost_per_case",
    "labor_cost_with_pto",
    "labor_cost_with_pto_per_case",
    "loaded_labor_cost",
    "loaded_labor_cost_per_case",
]


def is_total(site: Column) -> Column:
    return F.upper(site) == F.lit(TOTAL)


def site_totals(panel: DataFrame, measures=TOTAL_MEASURES, by=("acc_year", "week_start")) -> DataFrame:
    """Replace any TOTAL rows with fresh per-group sums over the site rows.

    Rows whose upper-cased site is TOTAL are dropped; one TOTAL row per group with a
    non-NULL year is added, each measure the sum over the group's site rows (0 when
    all are NULL). Site rows pass unchanged, so applying it twice changes nothing.
    Other columns of TOTAL rows are NULL.
    """
    sites = panel.filter(~is_total(F.col("warehouse")) | F.col("warehouse").isNull())
    keyed = sites.filter(F.col(by[0]).isNotNull()) if by else sites
    totals = keyed.groupBy(*by).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(panel.schema[m].dataType).alias(m) for m in measures]
    ).withColumn("warehouse", F.lit(TOTAL))
    return sites.unionByName(totals, allowMissingColumns=True)


def pto_factor(site: Column, factors: dict) -> Column:
    """Per-site PTO multiplier; NULL for sites without one."""
    out = F.lit(None).cast("double")
    for s, f in factors.items():
        out = F.when(site == F.lit(s), F.lit(float(f))).otherwise(out)
    return out


def with_site_pto(panel: DataFrame, factors: dict) -> DataFrame:
    """labor_cost_with_pto = raw cost x the site's PTO factor (NULL without a factor)."""
    return panel.withColumn(
        "labor_cost_with_pto", F.col("raw_labor_cost").cast("double") * pto_factor(F.col("warehouse"), factors)
    )


def unit_rates(panel: DataFrame, loaded_multiplier: float, transfer_col: str | None = None) -> DataFrame:
    """all_cases, sales per case, cases per hour, and each cost per case.

    all_cases = cases (0 if NULL), plus transfer cases when ``transfer_col`` is given.
    Sums are cast to double before dividing; a NULL side or a 0 divisor gives NULL.
    """
    all_cases = F.coalesce(F.col("cases"), F.lit(0)).cast("double")
    if transfer_col:
        all_cases = all_cases + F.coalesce(F.col(transfer_col), F.lit(0)).cast("double")
    p = panel.withColumn("all_cases", all_cases)
    p = p.withColumn("loaded_labor_cost", F.col("labor_cost_with_pto") * F.lit(loaded_multiplier))
    return p.withColumns(
        {
            "sales_per_case": safe_ratio(F.col("sales"), F.col("all_cases")),
            "cases_per_hour": safe_ratio(F.col("all_cases"), F.col("raw_labor_hours")),
            "raw_labor_cost_per_case": safe_ratio(F.col("raw_labor_cost"), F.col("all_cases")),
            "labor_cost_with_pto_per_case": safe_ratio(F.col("labor_cost_with_pto"), F.col("all_cases")),
            "loaded_labor_cost_per_case": safe_ratio(F.col("loaded_labor_cost"), F.col("all_cases")),
        }
    )


def finish_kpis(panel: DataFrame, columns, decimals: int, labels: dict) -> DataFrame:
    """Select the output columns, round every number half-to-even and relabel sites."""
    out = []
    for c in columns:
        if c == "warehouse":
            out.append(relabel_sites(F.col("warehouse"), labels).alias("warehouse"))
        elif c in ("acc_year", "week_start", "acc_week_number", "acc_period"):
            out.append(F.col(c))
        else:
            out.append(round_half_even(F.col(c), decimals).alias(c))
    return panel.select(*out)
