"""The yearly report on a hand-computed example (values worked out by hand)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sitekpi.config import ReportConfig
from sitekpi.plans.annual_report import annual_goal_report
from sitekpi.plans.weekly_kpis import weekly_labor_kpis
from tests.world import world

D = Decimal
W1, W2 = dt.date(2025, 1, 5), dt.date(2025, 1, 12)
CFG = ReportConfig(as_of=dt.date(2025, 1, 21), goal_policy={2025: "plan", 2026: "prior_year"})
SALES = [(W1, "JA", D(20000), D(1000)), (W1, "SP", D(120000), D(4000)), (W2, "JA", D(10000), D(1000))]
PAYROLL = {
    "2025-01-05": {
        "JA": {"raw_labor_cost": "500", "raw_labor_hours": "20"},
        "SP": {"raw_labor_cost": "2400", "raw_labor_hours": "100"},
    }
}
GOALS = {"2024-12-29": {"JA": {"raw_labor_cost/case_goal": ".40"}, "SP": {"raw_labor_cost/case_goal": ".70"}}}

COLS = [
    "sales_per_case",
    "cases_per_hour",
    "raw_labor_cost_per_case",
    "labor_cost_with_pto",
    "loaded_labor_cost",
    "loaded_labor_cost_per_case",
    "raw_labor_cost_per_case_goal",
    "raw_labor_cost_per_case_status",
]

EXPECTED = {
    (W1, "HA"): (30, 40, 0.6, 2544, 3688.8, 0.9222, 0.70, "met"),
    (None, "HA"): (30, 40, 0.6, 2544, 3688.8, 0.9222, 0.70, "met"),
    (W1, "JA"): (20, 50, 0.5, 545, 790.25, 0.79025, 0.40, "over"),
    (W2, "JA"): (10, None, None, None, None, None, 0.40, None),
    (None, "JA"): (15, 100, 0.25, 545, 790.25, 0.395125, 0.40, "met"),
    (W1, "TOTAL"): (28, 41.666667, 0.58, 3089, 4479.05, 0.89581, 0.64, "met"),
    (W2, "TOTAL"): (10, None, 0, 0, 0, 0, 0.40, "met"),
    (None, "TOTAL"): (25, 50, 0.483333, 3089, 4479.05, 0.746508, 0.60, "met"),
}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, str):
        return a == b
    return abs(float(a) - float(b)) <= 1e-6


@pytest.fixture(scope="module")
def report(spark):
    t = world(spark, SALES, PAYROLL, GOALS)
    kpis = weekly_labor_kpis(t, CFG)
    return {(r["week_start"], r["warehouse"]): r for r in annual_goal_report(kpis, t, CFG).collect()}


def test_report_has_exactly_the_expected_rows(report):
    assert set(report) == set(EXPECTED)


@pytest.mark.parametrize("key", sorted(EXPECTED, key=str))
def test_report_row_values(report, key):
    row = report[key]
    for col, want in zip(COLS, EXPECTED[key]):
        assert _close(row[col], want), f"{key} {col}: {row[col]} != {want}"


def test_total_goal_is_diluted_by_a_site_without_goal(spark):
    goals = {"2024-12-29": {"JA": {"raw_labor_cost/case_goal": ".40"}}}
    t = world(spark, SALES, PAYROLL, goals)
    rows = annual_goal_report(weekly_labor_kpis(t, CFG), t, CFG).collect()
    total = [r for r in rows if r["warehouse"] == "TOTAL" and r["week_start"] == W1][0]
    assert _close(total["raw_labor_cost_per_case_goal"], 0.08)


def test_prior_year_goals_match_by_fiscal_week_number(spark):
    sales = SALES + [(dt.date(2026, 1, 4), "JA", D(1000), D(100)), (dt.date(2026, 1, 11), "JA", D(1000), D(100))]
    cfg = CFG.with_(as_of=dt.date(2026, 1, 21))
    t = world(spark, sales, PAYROLL, GOALS)
    rows = annual_goal_report(weekly_labor_kpis(t, cfg), t, cfg).collect()
    got = {r["week_start"]: r["raw_labor_cost_per_case_goal"] for r in rows if r["warehouse"] == "JA" and r["acc_year"] == 2026 and r["row_type"] == "WEEK"}
    assert _close(got[dt.date(2026, 1, 4)], 0.5)
    assert got[dt.date(2026, 1, 11)] is None


def test_week_missing_from_calendar_has_no_total(spark):
    t = world(spark, SALES, PAYROLL, GOALS, skip_weeks=(W2,))
    rows = weekly_labor_kpis(t, CFG).collect()
    w2 = [r for r in rows if r["week_start"] == W2]
    assert [(r["warehouse"], r["acc_year"]) for r in w2] == [("JA", None)]


def test_site_without_pto_factor(spark):
    sales = SALES + [(W1, "ZZ", D(100), D(10))]
    payroll = {"2025-01-05": dict(PAYROLL["2025-01-05"], ZZ={"raw_labor_cost": "50", "raw_labor_hours": "5"})}
    t = world(spark, sales, payroll, GOALS, sites=("JA", "SP", "ZZ"))
    rows = {r["warehouse"]: r for r in weekly_labor_kpis(t, CFG.with_(sites=("JA", "SP", "ZZ"))).collect() if r["week_start"] == W1}
    assert rows["ZZ"]["labor_cost_with_pto"] is None and rows["ZZ"]["loaded_labor_cost"] is None
    assert _close(rows["TOTAL"]["raw_labor_cost"], 2950)
    assert _close(rows["TOTAL"]["labor_cost_with_pto"], 3089)


def test_repeated_payroll_key_fails_the_join(spark):
    from pyspark.sql import functions as F

    from sitekpi.operators.joins import validated_left_join

    left = spark.createDataFrame([(W1, "JA")], "week_start date, warehouse string")
    right = spark.createDataFrame([(W1, "JA", 1.0), (W1, "JA", 2.0)], "week_start date, warehouse string, v double")
    with pytest.raises(Exception, match="key repeats"):
        validated_left_join(left, right, ["week_start", "warehouse"], "payroll").collect()
    ok = validated_left_join(left, right.filter(F.col("v") == 1.0), ["week_start", "warehouse"], "payroll")
    assert ok.count() == 1
