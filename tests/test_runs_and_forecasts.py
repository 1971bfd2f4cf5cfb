"""Past runs against separate runs over what had arrived, and forecasts against the last known value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitekpi import jobs
from sitekpi.config import DEFAULT_CONFIG
from sitekpi.plans.forecast import labor_need_forecast
from sitekpi.plans.revisions import REPORTED
from sitekpi.plans.weekly_kpis import weekly_labor_kpis
from sitekpi.sources.tables import Tables
from tests.oracle import assert_frames_match


@pytest.fixture(scope="module")
def history(spark, sf01):
    return jobs.kpi_revision_history(spark, sf01).cache()


@pytest.mark.parametrize("run", [dt.date(2025, 1, 8), dt.date(2025, 7, 16), dt.date(2026, 1, 21)])
def test_a_past_run_reports_what_had_arrived(spark, sf01, history, run):
    t = Tables(spark, sf01)
    end = F.lit(dt.datetime.combine(run + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
    arrived = Tables.from_frames(
        spark, {"fact_sales": t.fact_sales.where(F.col("loaded_at") < end), "inbox_files": t.inbox_files.where(F.col("received_at") < end)}, sf01
    )
    wanted = weekly_labor_kpis(arrived, DEFAULT_CONFIG.with_(as_of=run)).select("week_start", "warehouse", *REPORTED)
    assert_frames_match(history.where(F.col("run_date") == run).select(*wanted.columns), wanted)


def test_changes_are_told_from_the_run_before(history):
    rows = {(r.run_date, r.week_start, r.warehouse): r for r in history.collect()}
    assert {k[0] for k in rows} == {dt.date(2025, 1, 8) + dt.timedelta(weeks=i) for i in range(55)}
    for (run, *key), r in rows.items():
        before = rows.get((run - dt.timedelta(weeks=1), *key))
        assert r.changed == (None if before is None else any(before[c] != r[c] for c in REPORTED))
    assert any(r.changed for r in rows.values())


@pytest.mark.parametrize("figure", ["cases", "hours"])
def test_forecast_beats_the_last_value(spark, sf01, figure):
    kpis = weekly_labor_kpis(Tables(spark, sf01), DEFAULT_CONFIG).cache()
    rows = labor_need_forecast(kpis, DEFAULT_CONFIG).collect()
    known = {(r.warehouse, r.week_start): {"cases": r.cases, "hours": r.raw_labor_hours}[figure] for r in kpis.collect()}
    error = last_error = 0.0
    for r in rows:
        if r.kind == "backtest" and r[f"actual_{figure}"] is not None:
            earlier = [(w, v) for (s, w), v in known.items() if s == r.warehouse and w < r.week_start and v is not None]
            error += abs(r[f"actual_{figure}"] - r[f"predicted_{figure}"])
            last_error += abs(r[f"actual_{figure}"] - (max(earlier)[1] if earlier else 0))
    assert error < last_error
    assert len(rows) == 30 * len({r.warehouse for r in rows}) and {r.kind for r in rows if r.week_start > dt.date(2026, 1, 11)} == {"forecast"}


def test_a_prediction_ignores_its_own_week_and_later_ones(spark):
    weeks = [dt.date(2024, 12, 29) + dt.timedelta(weeks=i) for i in range(55)]

    def predict(change):
        rows = [("JA", w, 100.0 + i, None if i % 7 == 3 else 40.0 + i) for i, w in enumerate(weeks)]
        rows = [(s, w, c * (9 if w >= change else 1), h) for s, w, c, h in rows]
        kpis = spark.createDataFrame([*rows, ("LX", weeks[-1], None, None)], "warehouse string, week_start date, cases double, raw_labor_hours double")
        return {(r.warehouse, r.week_start): (r.predicted_cases, r.predicted_hours) for r in labor_need_forecast(kpis, DEFAULT_CONFIG).collect()}

    changed = dt.date(2025, 11, 2)
    one, other = predict(changed), predict(dt.date.max)
    assert all((one[k] == other[k]) == (k[0] == "LX" or k[1] <= changed) for k in one)
    assert {v for (site, _), v in one.items() if site == "LX"} == {(0.0, 0.0)}
