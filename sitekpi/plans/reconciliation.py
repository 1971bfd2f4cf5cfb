"""Reports that account for what the weekly figures are made of: every delivered sales row,
goods lost between warehouses, and labor cost by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitekpi.config import TOTAL, ReportConfig
from sitekpi.functions.dates import key_to_date, lit_date, week_start
from sitekpi.functions.numeric import safe_ratio
from sitekpi.functions.text import relabel_sites
from sitekpi.operators.sales import SALES_SUM, kept_sales
from sitekpi.plans.weekly_kpis import weekly_labor_kpis
from sitekpi.session import materialize
from sitekpi.sources.tables import Tables


def _bare(name):
    """A name without any white space and in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)\s+", ""))


def sales_reconciliation(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Every fact row counted as reported, or as left out for the first reason that applies.

    One row per week, warehouse code and outcome. Customers are classed before the join, so
    the facts meet a table of two small columns, and sums combine map-side.
    """
    excluded = list(cfg.excluded_customers)
    name = F.col("customer_name")
    customer = (
        F.when(name.isNull(), "unnamed_customer")
        .when(name.isin(excluded), "internal_customer")
        .when(_bare(name).isin(["".join(x.split()).lower() for x in excluded]), "reported_lookalike")
        .otherwise("reported")
    )
    days = t.dim_time.select("time_key", F.col("sunday_saturdayweekstart").alias("week_start"))
    rows = (
        t.fact_sales.join(days, "time_key", "left")
        .join(t.dim_warehouses.select("warehouse_key", "warehouse"), "warehouse_key", "left")
        .join(t.dim_customers.select("customer_key", customer.alias("customer")), "customer_key", "left")
    )
    outcome = (
        F.when(F.col("week_start").isNull(), "no_day")
        .when(~F.col("week_start").between(lit_date(cfg.report_start), lit_date(cfg.last_closed_week)), "outside_window")
        .when(F.col("warehouse").isNull(), "no_warehouse")
        .when(~F.col("warehouse").isin(list(cfg.sites)), "other_warehouse")
        .otherwise(F.coalesce("customer", F.lit("no_customer")))
    )
    return rows.groupBy("week_start", "warehouse", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sales").cast(SALES_SUM).alias("sales"),
        F.sum("shipquantitycseq").cast(SALES_SUM).alias("cases"),
    )


def transfer_losses(t: Tables) -> DataFrame:
    """Shipped, received, unconfirmed and missing quantity per week and transfer route.

    Copies of a line count once. A line without a received quantity is unconfirmed, not
    missing; missing is negative where more came than was sent.
    """
    head = t.xfer_header.where("transfer_to_warehouse != transfer_from_warehouse").select(
        "reference_number",
        week_start(key_to_date(F.col("ship_date"))).alias("week_start"),
        F.col("transfer_from_warehouse").alias("from_warehouse"),
        F.col("transfer_to_warehouse").alias("to_warehouse"),
    )
    sent, came = F.col("ship_quantity"), F.col("receive_quantity")

    def total(x):
        return F.coalesce(F.sum(x), F.lit(0)).cast(SALES_SUM)

    sums = t.xfer_detail.distinct().join(head, "reference_number").groupBy("week_start", "from_warehouse", "to_warehouse").agg(
        F.count(F.lit(1)).alias("lines"),
        total(sent).alias("shipped"),
        total(came).alias("received"),
        total(F.when(came.isNull(), sent)).alias("unconfirmed"),
        total(sent - came).alias("missing"),
    )
    return sums.withColumn("loss_rate", safe_ratio(F.col("missing"), F.col("shipped") - F.col("unconfirmed")))


def customer_cost_to_serve(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Loaded labor cost of each site week shared out over its customers by cases, per fiscal year.

    Weeks without a labor cost or without cases are left out. The facts are summed per
    week, site and customer once; the weekly KPI table is built from those sums.
    """
    per_customer = materialize(kept_sales(t, cfg, extra={"customer_key": F.col("customer_key")}), "customer_weeks")
    weekly = per_customer.groupBy("week_start", "warehouse").agg(
        F.sum("sales").cast(SALES_SUM).alias("sales"), F.sum("cases").cast(SALES_SUM).alias("cases")
    )
    costs = weekly_labor_kpis(t, cfg, sales=weekly).where((F.col("warehouse") != TOTAL) & F.col("loaded_labor_cost").isNotNull() & (F.col("cases") != 0))
    costs = costs.select("acc_year", "week_start", "warehouse", "loaded_labor_cost", F.col("cases").alias("site_cases"))
    rows = per_customer.withColumn("warehouse", relabel_sites(F.col("warehouse"), cfg.site_labels)).join(costs, ["week_start", "warehouse"])
    share = F.col("loaded_labor_cost") * F.coalesce(F.col("cases").cast("double"), F.lit(0.0)) / F.col("site_cases")
    sums = rows.groupBy("acc_year", "warehouse", "customer_key").agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast(SALES_SUM).alias("cases"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(SALES_SUM).alias("sales"),
        F.sum(share).alias("labor_cost"),
    )
    return sums.join(t.dim_customers.select("customer_key", "customer_name", "division"), "customer_key").select(
        "acc_year",
        "warehouse",
        "customer_key",
        "customer_name",
        "division",
        "cases",
        "sales",
        "labor_cost",
        safe_ratio(F.col("labor_cost"), F.col("cases")).alias("labor_cost_per_case"),
        safe_ratio(F.col("labor_cost"), F.col("sales")).alias("labor_cost_per_sales"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_RECONCILIATION_SQL = r"""
WITH named AS (
  SELECT customer_key, customer_name,
         lower(regexp_replace(customer_name, '[\s\v\x{85}\p{Z}]+', '', 'g')) AS bare FROM dim_customers),
judged AS (
  SELECT t.sunday_saturdayweekstart AS week_start, w.warehouse, f.sales, f.shipquantitycseq,
         CASE WHEN t.time_key IS NULL THEN 'no_day'
              WHEN t.sunday_saturdayweekstart < DATE '2024-12-29' OR t.sunday_saturdayweekstart > DATE '2026-01-11' THEN 'outside_window'
              WHEN w.warehouse_key IS NULL THEN 'no_warehouse'
              WHEN w.warehouse NOT IN ('JA', 'LX', 'ML', 'SP', 'WA') THEN 'other_warehouse'
              WHEN c.customer_key IS NULL THEN 'no_customer'
              WHEN c.customer_name IS NULL THEN 'unnamed_customer'
              WHEN c.customer_name IN ('INVENTORY ADJUSTMENTS', 'CROSS DOCK - TRANSIT') THEN 'internal_customer'
              WHEN c.bare IN ('inventoryadjustments', 'crossdock-transit') THEN 'reported_lookalike'
              ELSE 'reported' END AS outcome
  FROM fact_sales f
  LEFT JOIN dim_time t ON f.time_key = t.time_key
  LEFT JOIN dim_warehouses w ON f.warehouse_key = w.warehouse_key
  LEFT JOIN named c ON f.customer_key = c.customer_key)
SELECT week_start, warehouse, outcome, COUNT(*) AS rows, SUM(sales) AS sales, SUM(shipquantitycseq) AS cases
FROM judged GROUP BY 1, 2, 3
"""

TRANSFER_LOSSES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM xfer_detail),
dated AS (SELECT *, CAST(TRY_STRPTIME(CAST(ship_date AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM xfer_header),
sums AS (
  SELECT CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start,
         transfer_from_warehouse AS from_warehouse, transfer_to_warehouse AS to_warehouse,
         COUNT(*) AS lines, SUM(ship_quantity) AS shipped, COALESCE(SUM(receive_quantity), 0) AS received,
         COALESCE(SUM(ship_quantity) FILTER (WHERE receive_quantity IS NULL), 0) AS unconfirmed,
         COALESCE(SUM(ship_quantity - receive_quantity), 0) AS missing
  FROM lines JOIN dated USING (reference_number)
  WHERE transfer_to_warehouse <> transfer_from_warehouse GROUP BY 1, 2, 3)
SELECT *, CAST(missing AS DOUBLE) / NULLIF(CAST(shipped - unconfirmed AS DOUBLE), 0) AS loss_rate FROM sums
"""
