"""What every past weekly run would have reported, from one pass over the sales rows.

Sales rows are summed by week, site and the first run after their arrival. Those sums are
few (weeks x sites x delays), so the state that each run saw is a running sum over them, and
the payroll of a run is the last restatement that had arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitekpi.config import ReportConfig
from sitekpi.functions.dates import last_closed_week_start
from sitekpi.functions.numeric import round_half_even
from sitekpi.functions.text import relabel_sites
from sitekpi.operators.calendar import week_years
from sitekpi.operators.kpis import TOTAL_MEASURES, site_totals, unit_rates, with_site_pto
from sitekpi.operators.sales import SALES_SUM, kept_sales
from sitekpi.session import materialize
from sitekpi.sources.inbox import latest_by_key, payroll_rows
from sitekpi.sources.tables import Tables

REPORTED = ("cases", "sales", "raw_labor_hours", "raw_labor_cost", "raw_labor_cost_per_case")


def first_run_after(arrived: Column, first_run: dt.date) -> Column:
    """Date of the first weekly run that sees what arrived then: runs take in their whole day, in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(arrived) / 86400).cast("int"))
    weeks = F.greatest(F.ceil(F.datediff(day, F.lit(first_run)) / 7), F.lit(0)).cast("int")
    return F.date_add(F.lit(first_run), 7 * weeks)


def kpi_revision_history(t: Tables, cfg: ReportConfig, first_run: dt.date) -> DataFrame:
    """The weekly figures of each run, weekly from ``first_run`` through ``cfg.as_of``.

    A run's rows are those of the weekly KPI table with its date as the as-of date, made from
    the sales rows and payroll files that had arrived by the end of that day (UTC). changed
    tells whether any figure differs from the run before; it is NULL where that run has no
    such row.
    """
    sales = kept_sales(t, cfg, extra={"run_date": first_run_after(F.col("loaded_at"), first_run)})
    received = payroll_rows(t.inbox_files).withColumn("run_date", first_run_after(F.col("received_at"), first_run))
    payroll = latest_by_key(received, ["week_start", "warehouse", "run_date"], ["raw_labor_cost", "raw_labor_hours"])
    news = sales.unionByName(
        payroll.select("week_start", "warehouse", "run_date", F.struct("raw_labor_cost", "raw_labor_hours").alias("payroll")), allowMissingColumns=True
    )
    keys = ("week_start", "warehouse")
    news = news.groupBy(*keys, "run_date").agg(F.sum("sales").alias("sales"), F.sum("cases").alias("cases"), F.sum("fact_rows").alias("fact_rows"), F.first("payroll", ignorenulls=True).alias("payroll"))
    news = materialize(news.where(F.col("run_date") <= F.lit(cfg.as_of)), "weekly-arrivals")

    runs = F.explode(F.sequence(F.min("run_date"), F.lit(cfg.as_of), F.expr("INTERVAL 7 DAYS"))).alias("run_date")
    seen = Window.partitionBy(*keys).orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    states = (
        news.groupBy(*keys).agg(runs)
        .join(news, [*keys, "run_date"], "left")
        .select(
            *keys, "run_date",
            *[F.sum(c).over(seen).cast(SALES_SUM).alias(c) for c in ("sales", "cases")],
            F.sum("fact_rows").over(seen).alias("_rows"),
            F.last("payroll", ignorenulls=True).over(seen).alias("_payroll"),
        )
        .where((F.col("_rows") > 0) & (F.col("week_start") <= last_closed_week_start(F.col("run_date"))))
    )
    years = week_years(t.fiscal_days).select("week_start", "acc_year")
    panel = states.select(*keys, "run_date", "sales", "cases", "_payroll.*").join(years, "week_start", "left")
    panel = materialize(with_site_pto(panel, cfg.pto_factors), "run-panels")
    rates = unit_rates(site_totals(panel, TOTAL_MEASURES, ("acc_year", "week_start", "run_date")), cfg.loaded_multiplier)

    figures = rates.select(
        "run_date", "week_start", relabel_sites(F.col("warehouse"), cfg.site_labels).alias("warehouse"), *[round_half_even(F.col(c), cfg.decimals).alias(c) for c in REPORTED]
    )
    earlier = Window.partitionBy("week_start", "warehouse").orderBy("run_date")
    before = F.lag(F.struct("run_date", *REPORTED)).over(earlier)
    same = [F.col(f"_before.{c}").eqNullSafe(F.col(c)) for c in REPORTED]
    changed = F.when(F.col("_before.run_date") == F.date_sub("run_date", 7), ~F.forall(F.array(*same), lambda s: s))
    return figures.withColumn("_before", before).withColumn("changed", changed).drop("_before")
