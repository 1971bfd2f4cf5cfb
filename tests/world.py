"""A tiny hand-built warehouse for hand-computed checks.

All names and figures are made up for the tests: one customer, two sites (JA, SP),
fiscal 2025 starting Sunday 2024-12-29 and fiscal 2026 starting 2025-12-28.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from sitekpi.sources.tables import Tables

FY2025 = dt.date(2024, 12, 29)
FY2026 = dt.date(2025, 12, 28)
FIRST_DAY = dt.date(2024, 12, 1)
LAST_DAY = dt.date(2026, 2, 28)


def _days():
    d = FIRST_DAY
    while d <= LAST_DAY:
        yield d
        d += dt.timedelta(days=1)


def time_key(d: dt.date) -> int:
    return (d - FIRST_DAY).days + 1


def dim_time(spark: SparkSession, skip_weeks=()):
    rows = []
    for d in _days():
        wk = d - dt.timedelta(days=(d.weekday() + 1) % 7)
        rows.append((time_key(d), d, wk, d.strftime("%a")))
    return spark.createDataFrame(rows, "time_key long, date date, sunday_saturdayweekstart date, day_name string")


def fiscal_days(spark: SparkSession, skip_weeks=()):
    rows = []
    for start, year in ((FY2025, 2025), (FY2026, 2026)):
        for i in range(364):
            d = start + dt.timedelta(days=i)
            week = i // 7 + 1
            wk_start = start + dt.timedelta(days=(week - 1) * 7)
            if wk_start in skip_weeks:
                continue
            period = min(12, 1 + sum(1 for b in (5, 9, 13, 18, 22, 26, 31, 35, 39, 44, 48) if week >= b))
            rows.append((d, year, wk_start, week, i % 7 + 1, period))
    return spark.createDataFrame(
        rows, "date date, acc_year int, week_start date, acc_week_number int, week_day_number int, acc_period int"
    )


def inbox(spark: SparkSession, payroll: dict, goals: dict | None = None, extra=()):
    received = dt.datetime(2025, 1, 20, 9, 0)
    rows = [("payroll/weekly/p.json", received, json.dumps(payroll).encode())]
    if goals is not None:
        rows.append(("goals/g.json", received, json.dumps(goals).encode()))
    rows.extend(extra)
    return spark.createDataFrame(
        [(p, r, len(c), bytearray(c)) for p, r, c in rows], "path string, received_at timestamp, length long, content binary"
    )


def world(spark: SparkSession, sales_rows, payroll: dict, goals: dict | None = None, sites=("JA", "SP"), skip_weeks=()) -> Tables:
    """sales_rows: (date, site, sales, cases)."""
    wh = spark.createDataFrame(
        [(i + 1, s, f"Site {s}") for i, s in enumerate(sites)], "warehouse_key long, warehouse string, warehouse_name string"
    )
    key = {s: i + 1 for i, s in enumerate(sites)}
    fact = spark.createDataFrame(
        [(time_key(d), 10, 100, key[s], sales, cases, None, dt.datetime(2025, 1, 20)) for d, s, sales, cases in sales_rows],
        "time_key long, customer_key long, product_key long, warehouse_key long, sales decimal(18,4), "
        "shipquantitycseq decimal(18,4), caseshipweight decimal(18,4), loaded_at timestamp",
    )
    customers = spark.createDataFrame([(10, "ACME FOODS", "EAST")], "customer_key long, customer_name string, division string")
    return Tables.from_frames(
        spark,
        {
            "fact_sales": fact,
            "dim_time": dim_time(spark),
            "dim_customers": customers,
            "dim_warehouses": wh,
            "fiscal_days": fiscal_days(spark, skip_weeks),
            "inbox_files": inbox(spark, payroll, goals),
        },
    )
