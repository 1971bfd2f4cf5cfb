"""Writes, merges, the weekly refresh and the streaming jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitekpi import jobs
from sitekpi.plans.refresh import latest_run, published_report, run_weekly_refresh
from sitekpi.config import DEFAULT_CONFIG
from sitekpi.sources.files import read_report_parts, write_report_parts
from sitekpi.streaming import jobs as sj
from sitekpi.streaming.snapshots import complete_snapshots
from tests.oracle import assert_frames_match, rows_of


def test_kpi_upsert_merge_takes_the_new_run_values(spark, sf01, tmp_path):
    merged = jobs.kpi_upsert_merge(spark, sf01, out_dir=str(tmp_path / "store"))
    new = jobs.weekly_labor_kpis(spark, sf01).select(*merged.columns[:-1])
    keys = new.select("week_start", "warehouse")
    assert_frames_match(merged.join(keys, ["week_start", "warehouse"], "left_semi").drop("change"), new)
    changes = {r.change for r in merged.collect()}
    assert changes <= {"inserted", "updated", "unchanged"} and "inserted" in changes


def test_report_parts_are_ordered_and_complete(spark, sf01, tmp_path):
    report = jobs.annual_goal_report(spark, sf01)
    path = str(tmp_path / "parts")
    write_report_parts(report, path)
    back = read_report_parts(spark, path)
    assert back.count() == report.count()
    one = read_report_parts(spark, path, acc_year=2025, warehouse="JA")
    rows = one.withColumn("f", F.input_file_name()).collect()
    assert len({r.f for r in rows}) == 1
    weeks = [r.week_start for r in rows]
    assert weeks[-1] is None and weeks[:-1] == sorted(weeks[:-1])
    assert one.count() == report.filter((F.col("acc_year") == 2025) & (F.col("warehouse") == "JA")).count()


def test_weekly_refresh_publishes_only_complete_runs(spark, sf001, tmp_path):
    root = str(tmp_path / "weekly")
    first = run_weekly_refresh(spark, sf001, root, DEFAULT_CONFIG)
    assert latest_run(spark, root) == first
    report = published_report(spark, root)
    second = run_weekly_refresh(spark, sf001, root, DEFAULT_CONFIG)
    assert second != first and latest_run(spark, root) == second
    assert_frames_match(published_report(spark, root), report)
    # A run whose payroll cannot be read stops before publishing.
    bad_dir = tmp_path / "bad_tables"
    for name in ("fact_sales", "dim_time", "dim_customers", "dim_warehouses", "fiscal_days",
                 "xfer_header", "xfer_detail", "product_master"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(bad_dir / f"{name}.parquet"))
    inbox = spark.read.parquet(f"{sf001}/inbox_files.parquet")
    broken = spark.createDataFrame(
        [("payroll/weekly/broken.json", dt.datetime(2026, 1, 20), 5, bytearray(b'{"x":'))],  # made up for the test
        inbox.schema,
    )
    inbox.unionByName(broken).write.parquet(str(bad_dir / "inbox_files.parquet"))
    with pytest.raises(Exception, match="does not parse"):
        run_weekly_refresh(spark, str(bad_dir), root, DEFAULT_CONFIG)
    assert latest_run(spark, root) == second
    assert_frames_match(published_report(spark, root), report)


def _deliver(df, landing):
    df.repartition(3).write.mode("append").parquet(landing)


def test_weekly_sales_stream_restart_and_late_rows(spark, sf01, tmp_path):
    fact = spark.read.parquet(f"{sf01}/fact_sales.parquet")
    landing, result, ckpt = (str(tmp_path / n) for n in ("landing", "result", "ckpt"))
    cut = F.lit(dt.datetime(2025, 9, 1)).cast("timestamp")
    # Late rows (loaded long after their week) are in the second delivery.
    _deliver(fact.filter(F.col("loaded_at") < cut), landing)
    sj.weekly_sales_stream(spark, sf01, landing, result, ckpt, DEFAULT_CONFIG, max_files=1)
    _deliver(fact.filter(F.col("loaded_at") >= cut), landing)
    sj.weekly_sales_stream(spark, sf01, landing, result, ckpt, DEFAULT_CONFIG, max_files=2)
    assert len(complete_snapshots(spark, result)) >= 4
    _, got = rows_of(sj.weekly_sales_result(spark, result))
    _, want = rows_of(jobs.weekly_sales_extract(spark, sf01))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_weekly_sales_batch_replay_is_idempotent(spark, sf001, tmp_path):
    from sitekpi.streaming.snapshots import previous_snapshot, write_snapshot
    from sitekpi.operators.sales import weekly_sales_extract
    from sitekpi.sources.tables import Tables

    t = Tables(spark, sf001)
    result = str(tmp_path / "r")
    batch = t.fact_sales
    for _ in range(2):  # the same batch id handled twice, as after a failure
        old = previous_snapshot(spark, result, 0, sj.WEEKLY_SALES_SCHEMA)
        write_snapshot(sj.merge_weekly_sales(old, weekly_sales_extract(t, DEFAULT_CONFIG, fact=batch)), result, 0)
    _, got = rows_of(sj.weekly_sales_result(spark, result))
    _, want = rows_of(jobs.weekly_sales_extract(spark, sf001))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_payroll_stream_does_not_depend_on_arrival_order(spark, sf01, tmp_path):
    inbox = spark.read.parquet(f"{sf01}/inbox_files.parquet")
    landing, result, ckpt = (str(tmp_path / n) for n in ("landing", "result", "ckpt"))
    newest_first = inbox.orderBy(F.col("received_at").desc())
    for part in (newest_first.limit(20), newest_first.subtract(newest_first.limit(20))):
        _deliver(part, landing)
        sj.payroll_inbox_stream(spark, landing, result, ckpt, inbox.schema, max_files=1)
    _, got = rows_of(sj.payroll_result(spark, result))
    _, want = rows_of(jobs.payroll_history_load(spark, sf01))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_timecard_stream_counts_each_file_once(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/timecard_lines.parquet")
    landing, result, ckpt = (str(tmp_path / n) for n in ("landing", "result", "ckpt"))
    paths = sorted(r.path for r in lines.select("path").distinct().collect())
    half = set(paths[: len(paths) // 2])
    first = F.col("path").isin(list(half))
    lines.filter(first).repartition(2, "path").write.mode("append").parquet(landing)
    sj.timecard_inbox_stream(spark, landing, result, ckpt, lines.schema, max_files=1)
    lines.filter(~first).repartition(2, "path").write.mode("append").parquet(landing)
    sj.timecard_inbox_stream(spark, landing, result, ckpt, lines.schema, max_files=1)
    sj.timecard_inbox_stream(spark, landing, result, ckpt, lines.schema, max_files=1)
    _, got = rows_of(sj.timecard_result(spark, result))
    _, want = rows_of(jobs.timecard_weekly_labor(spark, sf01))
    assert sorted(map(str, got)) == sorted(map(str, want))

