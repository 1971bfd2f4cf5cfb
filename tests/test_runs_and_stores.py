"""Stores that are merged and republished, and checks that must not depend on settings or on TOTAL rows."""

from __future__ import annotations

import datetime as dt

import pytest

from sitekpi import jobs
from sitekpi.config import DEFAULT_CONFIG
from sitekpi.operators import sales
from sitekpi.plans import refresh
from sitekpi.session import new_work_dir
from sitekpi.sources import files, inbox
from sitekpi.sources.tables import Tables


def test_merging_the_same_run_again_changes_nothing(spark, sf001):
    store = new_work_dir(spark, "merge-test")
    first = jobs.kpi_upsert_merge(spark, sf001, out_dir=store).collect()
    again = jobs.kpi_upsert_merge(spark, sf001, out_dir=store).collect()
    assert {r["change"] for r in first} >= {"inserted"}
    assert {r["change"] for r in again} == {"unchanged"}
    assert sorted(r[:7] for r in map(tuple, first) if r[0]) == sorted(r[:7] for r in map(tuple, again) if r[0])


def test_a_stop_while_publishing_leaves_the_previous_run(spark, monkeypatch):
    root = new_work_dir(spark, "publish-test")
    assert refresh.latest_run(spark, root) is None
    refresh.publish(spark, root, "run-1")
    monkeypatch.setattr(refresh.time, "time_ns", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.publish(spark, root, "run-2")
    assert refresh.latest_run(spark, root) == "run-1"


def test_arrival_days_are_utc_days(spark, sf001):
    want = sorted(map(tuple, jobs.duplicate_delivery_audit(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, jobs.duplicate_delivery_audit(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_broken_json_is_routed_as_text(spark):
    # Made-up payroll files; the second one was cut off.
    whole = b'{"2025-03-02": {"JA": {"raw_labor_cost": "1", "raw_labor_hours": "2"}}}'
    rows = [("payroll/a.json", dt.datetime(2025, 1, 1), whole), ("payroll/b.json", dt.datetime(2025, 1, 1), whole[:30])]
    files = spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, t, c in rows], "path string, received_at timestamp, length long, content binary")
    got = {r["path"]: (r["format"], r["rows"]) for r in inbox.payroll_format_routing(files).collect()}
    assert got == {"payroll/a.json": ("nested", 1), "payroll/b.json": ("text", 0)}


def test_outliers_are_sites(spark, sf01):
    assert "TOTAL" not in {r["warehouse"] for r in jobs.site_cost_outliers(spark, sf01).collect()}


def test_a_million_customers_are_still_broadcast(spark, sf001, monkeypatch):
    many = new_work_dir(spark, "customers-test")
    spark.range(1_200_000).selectExpr("id AS customer_key", "concat('customer ', id) AS customer_name", "'x' AS division").write.parquet(many)
    tables = Tables(spark, sf001)
    monkeypatch.setattr(type(tables), "dim_customers", property(lambda self: spark.read.parquet(many)), raising=False)
    plan = sales.weekly_sales_extract(tables, DEFAULT_CONFIG)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _goal_files(spark, *contents: str):
    """Made-up goal files, received one day after the other."""
    rows = [(f"goals/{i}.json", dt.datetime(2025, 1, 1 + i), len(c), bytearray(c.encode())) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, received_at timestamp, length long, content binary")


def test_customer_costs_add_up_to_the_site_costs(spark, sf001):
    served = jobs.customer_cost_to_serve(spark, sf001).groupBy("acc_year", "warehouse").sum("labor_cost").collect()
    kpis = jobs.weekly_labor_kpis(spark, sf001).where("warehouse != 'TOTAL' AND cases != 0")
    want = {tuple(r[:2]): r[2] for r in kpis.groupBy("acc_year", "warehouse").sum("loaded_labor_cost").collect() if r[2] is not None}
    assert served and {tuple(r[:2]): pytest.approx(r[2]) for r in served} == want


@pytest.mark.parametrize("job", ["weekly_sales_extract", "fiscal_calendar_extract", "weekly_transfer_table", "weekly_labor_kpis", "legacy_labor_kpis"])
def test_a_second_run_replaces_the_written_file(spark, sf001, job):
    path = new_work_dir(spark, "file-test")
    for _ in range(2):
        rows = getattr(jobs, job)(spark, sf001, out_dir=path)
    assert files.read_csv(spark, path, rows.schema).exceptAll(rows).isEmpty()
    assert spark.read.option("header", True).csv(path).count() == rows.count()
