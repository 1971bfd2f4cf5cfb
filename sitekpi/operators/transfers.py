"""Outbound inter-site transfers: line filter, daily and weekly sums, wide and long forms.

All sites come from one scan of the transfer tables: lines are filtered once and
summed per (ship date, sending site); the per-site columns of the wide table come
from a pivot with a fixed site list, not from one query per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitekpi.config import ReportConfig
from sitekpi.functions.dates import date_to_key, key_to_date, lit_date
from sitekpi.functions.text import relabel_sites, unlabel_sites
from sitekpi.operators.calendar import week_years
from sitekpi.sources.tables import Tables

TRANSFER_PREFIX = "transfer_cases_"


def _key(d) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def outbound_transfer_lines(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Transfer lines that count as outbound site-to-site shipments in the report window.

    Header filters (ship date window as yyyymmdd numbers, sending site, a destination
    that differs from the origin) reach the header scan; item filters (commodity
    without trailing blanks, class) apply to the item master before its join. NULL
    destinations, commodities or classes drop the line. Copies of lines stay.

    Header and lines are both large: they meet in a shuffle join on the reference
    number (unique in the header, a few lines each). The filtered item master is
    broadcast after a size check; beyond it, adaptive execution splits the partition
    of an item that carries a large share of the lines.
    """
    head = t.xfer_header.filter(
        (F.col("ship_date") >= _key(cfg.report_start))
        & (F.col("ship_date") < _key(cfg.window_end_excl))
        & F.col("transfer_from_warehouse").isin(list(cfg.sites))
        & F.col("transfer_to_warehouse").isNotNull()
        & (F.col("transfer_to_warehouse") != F.col("transfer_from_warehouse"))
    ).select(
        "reference_number",
        "ship_date",
        F.col("transfer_from_warehouse").alias("from_warehouse"),
        F.col("transfer_to_warehouse").alias("to_warehouse"),
    )
    items = t.product_master.select("product", F.rtrim(F.col("commodity")).alias("commodity"), "class").filter(
        ~F.col("commodity").isin(list(cfg.excluded_commodities)) & ~F.col("class").isin(list(cfg.excluded_classes))
    )
    lines = t.xfer_detail.select("reference_number", "line_number", "product", "receive_quantity")
    joined = lines.join(head, "reference_number").join(items, "product")
    return joined.select(
        "reference_number",
        "line_number",
        "ship_date",
        key_to_date(F.col("ship_date")).alias("ship_day"),
        "from_warehouse",
        "to_warehouse",
        "product",
        "commodity",
        "class",
        "receive_quantity",
    )


def daily_transfers(lines: DataFrame) -> DataFrame:
    """Received quantity per ship date (yyyymmdd, invalid days kept) and sending site."""
    return lines.groupBy("ship_date", "from_warehouse").agg(
        F.sum("receive_quantity").cast("decimal(28,4)").alias("daily_qty")
    )


def weekly_transfers(daily: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Daily quantities re-summed per sales week and sending site (long form).

    Ship dates are matched to calendar days through their yyyymmdd key; numbers that
    are no calendar day drop out. Daily sums are made before this join.
    """
    days = dim_time.select(date_to_key(F.col("date")).alias("ship_date"), F.col("sunday_saturdayweekstart").alias("week_start"))
    return (
        daily.join(days, "ship_date")
        .groupBy("week_start", F.col("from_warehouse").alias("warehouse"))
        .agg(F.sum("daily_qty").cast("decimal(38,4)").alias("transfer_cases"))
    )


def transfer_column_order(cfg: ReportConfig) -> list[str]:
    """Output labels of the sites in the wide table's column order."""
    return [cfg.site_labels.get(s, s) for s in cfg.transfer_columns]


def weekly_transfer_table(weekly: DataFrame, t: Tables, cfg: ReportConfig) -> DataFrame:
    """One row per calendar week of the window, fiscal year, one quantity column per site.

    Weeks come from the calendar, not from the transfers, so weeks without transfers
    appear with 0 in every column.
    """
    labels = transfer_column_order(cfg)
    wide = (
        weekly.withColumn("label", relabel_sites(F.col("warehouse"), cfg.site_labels))
        .groupBy("week_start")
        .pivot("label", labels)
        .agg(F.sum("transfer_cases"))
    )
    spine = (
        t.dim_time.filter(
            F.col("sunday_saturdayweekstart").between(lit_date(cfg.report_start), lit_date(cfg.last_closed_week))
        )
        .select(F.col("sunday_saturdayweekstart").alias("week_start"))
        .distinct()
    )
    years = week_years(t.fiscal_days).select("week_start", "acc_year")
    out = spine.join(years, "week_start", "left").join(wide, "week_start", "left")
    return out.select(
        "acc_year",
        "week_start",
        *[
            F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("decimal(38,4)").alias(f"{TRANSFER_PREFIX}{lab}")
            for lab in labels
        ],
    )


def unpivot_transfers(wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Wide transfer columns back to (week_start, warehouse, transfer_cases) rows.

    The site is the last two letters of the column name, relabelled to its code (HA
    means SP); columns whose suffix is no reporting site are dropped; NULLs are kept.
    """
    cols = [c for c in wide.columns if c.startswith(TRANSFER_PREFIX)]
    long = wide.unpivot(["week_start"], cols, "column", "transfer_cases")
    site = unlabel_sites(F.substring(F.col("column"), -2, 2), cfg.site_labels)
    return long.select("week_start", site.alias("warehouse"), "transfer_cases").filter(
        F.col("warehouse").isin(list(cfg.sites))
    )


def sales_with_transfers(sales: DataFrame, wide: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Weekly site sales rows with the site's outbound transfer cases attached (left join)."""
    long = unpivot_transfers(wide, cfg)
    return sales.join(long, ["week_start", "warehouse"], "left").select(
        "week_start", "warehouse", "sales", "cases", "transfer_cases"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

OUTBOUND_TRANSFER_LINES_SQL = """
SELECT h.reference_number, d.line_number, h.ship_date,
       TRY_STRPTIME(LPAD(CAST(h.ship_date AS VARCHAR), 8, '0'), '%Y%m%d')::DATE AS ship_day,
       h.transfer_from_warehouse AS from_warehouse, h.transfer_to_warehouse AS to_warehouse,
       d.product, RTRIM(p.commodity) AS commodity, p.class, d.receive_quantity
FROM xfer_detail d
JOIN xfer_header h ON d.reference_number = h.reference_number
JOIN product_master p ON d.product = p.product
WHERE h.ship_date >= 20241229 AND h.ship_date < 20260118
  AND h.transfer_from_warehouse IN ('JA', 'LX', 'ML', 'SP', 'WA')
  AND h.transfer_to_warehouse <> h.transfer_from_warehouse
  AND RTRIM(p.commodity) NOT IN ('SUPPLIES/SEL', 'SUPPLY', 'GMP', 'HERBS')
  AND p.class <> 'OG'
"""

DAILY_TRANSFERS_SQL = f"""
SELECT ship_date, from_warehouse, CAST(SUM(receive_quantity) AS DECIMAL(28,4)) AS daily_qty
FROM ({OUTBOUND_TRANSFER_LINES_SQL}) l GROUP BY 1, 2
"""

WEEKLY_TRANSFERS_SQL = f"""
SELECT t.sunday_saturdayweekstart AS week_start, d.from_warehouse AS warehouse,
       CAST(SUM(d.daily_qty) AS DECIMAL(38,4)) AS transfer_cases
FROM ({DAILY_TRANSFERS_SQL}) d
JOIN dim_time t ON CAST(strftime(t.date, '%Y%m%d') AS BIGINT) = d.ship_date
GROUP BY 1, 2
"""

WEEKLY_TRANSFER_TABLE_SQL = f"""
WITH w AS ({WEEKLY_TRANSFERS_SQL}),
weeks AS (SELECT DISTINCT sunday_saturdayweekstart AS week_start FROM dim_time
          WHERE sunday_saturdayweekstart BETWEEN DATE '2024-12-29' AND DATE '2026-01-11'),
cal AS (SELECT DISTINCT week_start, acc_year FROM fiscal_days WHERE week_day_number = 1)
SELECT c.acc_year, k.week_start,
       CAST(COALESCE(SUM(w.transfer_cases) FILTER (WHERE w.warehouse = 'SP'), 0) AS DECIMAL(38,4)) AS transfer_cases_HA,
       CAST(COALESCE(SUM(w.transfer_cases) FILTER (WHERE w.warehouse = 'JA'), 0) AS DECIMAL(38,4)) AS transfer_cases_JA,
       CAST(COALESCE(SUM(w.transfer_cases) FILTER (WHERE w.warehouse = 'ML'), 0) AS DECIMAL(38,4)) AS transfer_cases_ML,
       CAST(COALESCE(SUM(w.transfer_cases) FILTER (WHERE w.warehouse = 'LX'), 0) AS DECIMAL(38,4)) AS transfer_cases_LX,
       CAST(COALESCE(SUM(w.transfer_cases) FILTER (WHERE w.warehouse = 'WA'), 0) AS DECIMAL(38,4)) AS transfer_cases_WA
FROM weeks k LEFT JOIN cal c ON c.week_start = k.week_start LEFT JOIN w ON w.week_start = k.week_start
GROUP BY 1, 2
"""
