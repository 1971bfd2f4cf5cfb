"""Sales extracts: closed-week windows, weekly site sums, detail rows and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitekpi.config import ReportConfig
from sitekpi.operators.dims import days_between, reporting_sites, weeks_between
from sitekpi.session import materialize
from sitekpi.sources.tables import Tables

SALES_SUM = "decimal(28,4)"

FACT_COLUMNS = [
    "time_key",
    "customer_key",
    "product_key",
    "warehouse_key",
    "sales",
    "shipquantitycseq",
    "caseshipweight",
    "loaded_at",
]


def closed_weeks_filter(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Fact rows dated from the report start up to the end of the last closed week.

    Fact rows without a calendar day drop out; copies stay. Adds the day's date.
    """
    sl = days_between(t.dim_time, cfg.report_start, cfg.window_end_excl)
    fact = t.fact_sales.filter(sl.fact_filter())
    out = fact.join(sl.days.select("time_key", "date"), "time_key")
    return out.select(
        F.col("time_key"),
        F.col("date"),
        *[F.col(c) for c in FACT_COLUMNS if c != "time_key"],
    )


def kept_sales(
    t: Tables,
    cfg: ReportConfig,
    extra: dict[str, Column] | None = None,
    fact: DataFrame | None = None,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Per (week_start, warehouse, extra keys): sums over the fact rows kept by the report.

    ``sums`` names further columns to sum up beside sales and cases.

    Kept rows: calendar week within the closed-week window (also pushed to the fact
    scan as a ``time_key`` range), a reporting site, and a customer whose name is
    present and not one of the excluded pseudo-customers (exact comparison).

    Customers are applied as a semi-join. The kept customer keys are broadcast when
    a size check shows they fit; beyond that bound the semi-join shuffles, and
    adaptive execution splits the partition of a customer holding a large share of
    the facts. The aggregation combines map-side, so its shuffle carries at most
    weeks x sites rows per task.
    """
    extra = extra or {}
    fact = fact if fact is not None else t.fact_sales
    sl = weeks_between(t.dim_time, cfg.report_start, cfg.last_closed_week)
    sites = reporting_sites(t.dim_warehouses, cfg.sites)
    customers = t.dim_customers.filter(
        F.col("customer_name").isNotNull() & ~F.col("customer_name").isin(list(cfg.excluded_customers))
    ).select("customer_key")
    rows = (
        fact.filter(sl.fact_filter())
        .join(sl.days.select("time_key", "week_start"), "time_key")
        .join(sites, "warehouse_key")
        .join(customers, "customer_key", "left_semi")
        .withColumns(extra)
    )
    keys = ["week_start", "warehouse", *extra.keys()]
    return rows.groupBy(*keys).agg(
        F.sum("sales").alias("sales"),
        F.sum("shipquantitycseq").alias("cases"),
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.sum(c).alias(name) for name, c in (sums or {}).items()],
    )


def weekly_sales_extract(t: Tables, cfg: ReportConfig, fact: DataFrame | None = None) -> DataFrame:
    """Weekly net sales and shipped cases per reporting site over the closed weeks."""
    agg = kept_sales(t, cfg, fact=fact)
    return agg.select(
        "week_start",
        "warehouse",
        F.col("sales").cast(SALES_SUM).alias("sales"),
        F.col("cases").cast(SALES_SUM).alias("cases"),
    )


def late_sales_restatement(t: Tables, cfg: ReportConfig, previous_run: dt.datetime) -> DataFrame:
    """Weekly site sums before and after the fact rows that arrived since the last run.

    One pass: rows are tagged late or not, summed per (week, site, tag), and the two
    tags are folded into before/after columns. Only pairs with late rows are kept.
    """
    is_late = F.col("loaded_at") >= F.lit(previous_run).cast("timestamp")
    agg = kept_sales(t, cfg, extra={"is_late": is_late})
    early = ~F.col("is_late")
    folded = agg.groupBy("week_start", "warehouse").agg(
        F.sum(F.when(early, F.col("sales"))).alias("sales_before"),
        F.sum("sales").alias("sales_after"),
        F.sum(F.when(early, F.col("cases"))).alias("cases_before"),
        F.sum("cases").alias("cases_after"),
        F.coalesce(F.sum(F.when(F.col("is_late"), F.col("fact_rows"))), F.lit(0)).alias("late_rows"),
    )
    return folded.filter(F.col("late_rows") > 0).select(
        "week_start",
        "warehouse",
        F.col("sales_before").cast(SALES_SUM).alias("sales_before"),
        F.col("sales_after").cast(SALES_SUM).alias("sales_after"),
        F.col("cases_before").cast(SALES_SUM).alias("cases_before"),
        F.col("cases_after").cast(SALES_SUM).alias("cases_after"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )


def sales_detail(t: Tables, cfg: ReportConfig, with_products: bool = True, fact: DataFrame | None = None) -> DataFrame:
    """Fact lines with day, week, customer, division and site, through all five dimensions.

    Inner joins: a fact row missing any dimension match (including a product without
    a commodity) drops out. Products are joined to commodities first, so the fact
    meets one product-commodity table, as a semi-join (it adds no columns). Copies of
    fact rows stay copies. ``with_products=False`` skips the product dimensions.
    Spark broadcasts dimensions by their size; beyond the threshold the join shuffles
    and adaptive execution splits the partition of a customer or product holding a
    large share of the facts.
    """
    sl = weeks_between(t.dim_time, cfg.report_start, cfg.last_closed_week)
    sites = reporting_sites(t.dim_warehouses, cfg.sites)
    customers = t.dim_customers.select("customer_key", "customer_name", "division")
    fact = fact if fact is not None else t.fact_sales
    rows = fact.filter(sl.fact_filter()).join(sl.days, "time_key").join(sites, "warehouse_key")
    if with_products:
        products = t.dim_products.select("product_key", "commodity_key").join(t.dim_commodities.select("commodity_key"), "commodity_key")
        rows = rows.join(products.select("product_key"), "product_key", "left_semi")
    rows = rows.join(customers, "customer_key")
    return rows.select(
        "date",
        "week_start",
        "customer_name",
        F.col("sales").alias("net_sales"),
        F.col("shipquantitycseq").alias("shipped_cases"),
        "warehouse",
        "division",
    )


def sales_detail_basic(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Detail rows through the time, customer and site dimensions only."""
    return sales_detail(t, cfg, with_products=False)


def customer_drilldown(detail: DataFrame, customer_name: str, start: dt.date, end: dt.date) -> DataFrame:
    """One customer's detail rows within an inclusive date range (exact name match)."""
    return detail.filter(
        (F.col("customer_name") == F.lit(customer_name))
        & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def exclude_customers(detail: DataFrame, names) -> DataFrame:
    """Drop rows of the named customers; rows with a NULL name are kept."""
    return detail.filter(F.col("customer_name").isNull() | ~F.col("customer_name").isin(list(names)))


def dense_sales_grid(detail: DataFrame) -> DataFrame:
    """Every observed week times every observed site, zero-filled, with sales per case.

    Built without a cross join: rows are summed per (week, site), pivoted to one
    column per observed site (the distinct sites are a dimension, a handful of
    values), and stacked back to rows, so absent pairs come back as NULL and are
    filled with 0. The sums are written once: the sites and the cells both come from
    that small table, so the detail rows are read a single time.
    """
    sums = materialize(
        detail.groupBy("week_start", "warehouse").agg(
            F.sum("net_sales").alias("sales"), F.sum("shipped_cases").alias("cases"), F.count(F.lit(1)).alias("n")
        ),
        "site_week_sums",
    )
    sites = sorted(r["warehouse"] for r in sums.select("warehouse").distinct().collect())
    if not sites:
        return sums.select(
            "week_start",
            "warehouse",
            F.col("sales").cast(SALES_SUM).alias("sales"),
            F.col("cases").cast(SALES_SUM).alias("cases"),
            F.lit(None).cast("double").alias("sales_per_case"),
        )
    wide = sums.groupBy("week_start").pivot("warehouse", sites).agg(
        F.first(F.struct(F.col("sales"), F.col("cases"), F.col("n"))).alias("v")
    )
    stacked = wide.select(
        "week_start",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("warehouse"), F.col(f"`{s}`").alias("v")) for s in sites])
        ).alias("cell"),
    )
    sales = F.when(F.col("cell.v.n").isNull(), F.lit(0)).otherwise(F.coalesce(F.col("cell.v.sales"), F.lit(0)))
    cases = F.when(F.col("cell.v.n").isNull(), F.lit(0)).otherwise(F.coalesce(F.col("cell.v.cases"), F.lit(0)))
    out = stacked.select(
        "week_start",
        F.col("cell.warehouse").alias("warehouse"),
        sales.cast(SALES_SUM).alias("sales"),
        cases.cast(SALES_SUM).alias("cases"),
    )
    return out.withColumn("sales_per_case", F.try_divide(F.col("sales").cast("double"), F.col("cases").cast("double")))


def duplicate_delivery_audit(fact: DataFrame) -> DataFrame:
    """Per arrival day in UTC: rows, distinct rows and extra copies of exact duplicate facts.

    Copies agree on every column (NULLs equal), hence on the arrival day, so rows are
    grouped by all columns once and the group sizes are summed per day.
    """
    cols = fact.columns
    per_row = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_day = per_row.groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")).alias("load_date")).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.select(
        "load_date",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the sales queries return, over the input tables
# registered as views under their names; the tests compare the jobs with them.

_KEPT_WEEKS = "t.sunday_saturdayweekstart BETWEEN DATE '2024-12-29' AND DATE '2026-01-11'"
_SITES = "('JA', 'LX', 'ML', 'SP', 'WA')"
_EXCLUDED = "('INVENTORY ADJUSTMENTS', 'CROSS DOCK - TRANSIT')"

WEEKLY_SALES_EXTRACT_SQL = f"""
SELECT t.sunday_saturdayweekstart AS week_start, w.warehouse,
       CAST(SUM(f.sales) AS DECIMAL(28,4)) AS sales,
       CAST(SUM(f.shipquantitycseq) AS DECIMAL(28,4)) AS cases
FROM fact_sales f
JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_warehouses w ON f.warehouse_key = w.warehouse_key
WHERE {_KEPT_WEEKS} AND w.warehouse IN {_SITES} AND c.customer_name NOT IN {_EXCLUDED}
GROUP BY 1, 2
"""

CLOSED_WEEKS_FILTER_SQL = """
SELECT f.time_key, t.date, f.customer_key, f.product_key, f.warehouse_key, f.sales,
       f.shipquantitycseq, f.caseshipweight, f.loaded_at
FROM fact_sales f JOIN dim_time t ON f.time_key = t.time_key
WHERE t.date >= DATE '2024-12-29' AND t.date < DATE '2026-01-18'
"""

SALES_DETAIL_SQL = f"""
SELECT t.date, t.sunday_saturdayweekstart AS week_start, c.customer_name, f.sales AS net_sales,
       f.shipquantitycseq AS shipped_cases, w.warehouse, c.division
FROM fact_sales f
JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_warehouses w ON f.warehouse_key = w.warehouse_key
JOIN dim_products p ON f.product_key = p.product_key
JOIN dim_commodities m ON p.commodity_key = m.commodity_key
WHERE {_KEPT_WEEKS} AND w.warehouse IN {_SITES}
"""

CUSTOMER_DRILLDOWN_SQL = f"""
SELECT * FROM ({SALES_DETAIL_SQL}) d
WHERE customer_name = 'CROSS DOCK - TRANSIT' AND date BETWEEN DATE '2024-12-29' AND DATE '2025-01-04'
"""


def _grid_sql(detail_sql: str) -> str:
    return f"""
WITH d AS (SELECT * FROM ({detail_sql}) x WHERE customer_name IS NULL OR customer_name NOT IN {_EXCLUDED}),
weeks AS (SELECT DISTINCT week_start FROM d),
sites AS (SELECT DISTINCT warehouse FROM d),
sums AS (SELECT week_start, warehouse, SUM(net_sales) AS s, SUM(shipped_cases) AS c, COUNT(*) AS n
         FROM d GROUP BY 1, 2)
SELECT k.week_start, k.warehouse,
       CAST(CASE WHEN s.n IS NULL THEN 0 ELSE COALESCE(s.s, 0) END AS DECIMAL(28,4)) AS sales,
       CAST(CASE WHEN s.n IS NULL THEN 0 ELSE COALESCE(s.c, 0) END AS DECIMAL(28,4)) AS cases,
       CAST(CASE WHEN s.n IS NULL THEN 0 ELSE COALESCE(s.s, 0) END AS DOUBLE)
         / NULLIF(CAST(CASE WHEN s.n IS NULL THEN 0 ELSE COALESCE(s.c, 0) END AS DOUBLE), 0) AS sales_per_case
FROM (SELECT week_start, warehouse FROM weeks, sites) k
LEFT JOIN sums s ON s.week_start = k.week_start AND s.warehouse = k.warehouse
"""


_BASIC_DETAIL_SQL = f"""
SELECT t.date, t.sunday_saturdayweekstart AS week_start, c.customer_name, f.sales AS net_sales,
       f.shipquantitycseq AS shipped_cases, w.warehouse, c.division
FROM fact_sales f
JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_warehouses w ON f.warehouse_key = w.warehouse_key
WHERE {_KEPT_WEEKS} AND w.warehouse IN {_SITES}
"""

DENSE_SALES_GRID_SQL = _grid_sql(_BASIC_DETAIL_SQL)
LEGACY_SALES_GRID_SQL = _grid_sql(SALES_DETAIL_SQL)

OLDEST_WEEKLY_REPORT_SQL = f"""
SELECT week_start, CAST(SUM(sales) AS DECIMAL(38,4)) AS sales, CAST(SUM(cases) AS DECIMAL(38,4)) AS cases,
       AVG(sales_per_case) AS mean_sales_per_case
FROM ({LEGACY_SALES_GRID_SQL}) g GROUP BY 1
"""

LATE_SALES_RESTATEMENT_SQL = f"""
WITH kept AS (
  SELECT t.sunday_saturdayweekstart AS week_start, w.warehouse, f.sales, f.shipquantitycseq AS cases,
         f.loaded_at >= TIMESTAMPTZ '2026-01-14 00:00:00+00' AS late
  FROM fact_sales f
  JOIN dim_time t ON f.time_key = t.time_key
  JOIN dim_customers c ON f.customer_key = c.customer_key
  JOIN dim_warehouses w ON f.warehouse_key = w.warehouse_key
  WHERE {_KEPT_WEEKS} AND w.warehouse IN {_SITES} AND c.customer_name NOT IN {_EXCLUDED})
SELECT week_start, warehouse,
       CAST(SUM(sales) FILTER (WHERE NOT late) AS DECIMAL(28,4)) AS sales_before,
       CAST(SUM(sales) AS DECIMAL(28,4)) AS sales_after,
       CAST(SUM(cases) FILTER (WHERE NOT late) AS DECIMAL(28,4)) AS cases_before,
       CAST(SUM(cases) AS DECIMAL(28,4)) AS cases_after,
       CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM kept GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE late) > 0
"""

DUPLICATE_DELIVERY_AUDIT_SQL = """
WITH g AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, COUNT(*) AS copies
           FROM fact_sales
           GROUP BY time_key, customer_key, product_key, warehouse_key, sales, shipquantitycseq,
                    caseshipweight, loaded_at)
SELECT load_date, CAST(SUM(copies) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies
FROM g GROUP BY 1
"""
