"""Input formats and column helpers on small hand-made inputs.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sitekpi.functions.dates import goal_horizon, last_closed_week_start, last_closed_week_start_py
from sitekpi.functions.numeric import round_half_even
from sitekpi.operators.calendar import fiscal_week_check
from sitekpi.operators.kpis import site_totals
from sitekpi.sources import inbox, timecards
from sitekpi.sources.files import read_csv, read_csv_sniffed, write_csv
from tests.world import dim_time, fiscal_days

RECEIVED = dt.datetime(2025, 2, 1, 8, 0)


def inbox_of(spark, files):
    rows = [(p, RECEIVED + dt.timedelta(minutes=i), bytearray(c.encode("utf-8"))) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(
        [(p, r, len(c), c) for p, r, c in rows], "path string, received_at timestamp, length long, content binary"
    )


NESTED = '{"2025-01-05": {"ja": {"raw_labor_cost": "500", "raw_labor_hours": "20"}}, "2025-01-12": null}'
RECORDS = (
    '[{"week": "2025-01-05", "wh": "JA", "labor_cost": 1, "labor_hours": 1},\n'
    ' {"week": "2025-01-05", "wh": " ja ", "labor_cost": 500, "labor_hours": 20}]'
)
TEXT = "preamble 2025-01-05 ja raw_labor_cost 500\n  raw_labor_hours 20 TOTAL raw_labor_cost 500 raw_labor_hours 20"


@pytest.mark.parametrize("path,content", [("payroll/a.json", NESTED), ("payroll/b.json", RECORDS), ("payroll/c.txt", TEXT)])
def test_each_payroll_format_loads_the_same_row(spark, path, content):
    rows = inbox.payroll_history_load(inbox_of(spark, [(path, content)])).collect()
    assert [(r.week_start, r.warehouse, r.raw_labor_cost, r.raw_labor_hours) for r in rows] == [
        (dt.date(2025, 1, 5), "JA", Decimal("500.0000"), Decimal("20.0000"))
    ]


def test_repeated_json_key_keeps_last_value_and_latest_file_wins(spark):
    first = '{"2025-01-05": {"SP": {"raw_labor_cost": "1"}, "WA": {"raw_labor_cost": "7"}, "SP": {"raw_labor_cost": "2"}}}'
    later = '{"2025-01-05": {"WA": {"raw_labor_cost": "8", "raw_labor_cost": "9"}}}'
    rows = inbox.payroll_history_load(inbox_of(spark, [("payroll/1.json", first), ("payroll/2.json", later)])).collect()
    got = {r.warehouse: r.raw_labor_cost for r in rows}
    assert got == {"SP": Decimal("2.0000"), "WA": Decimal("9.0000")}


def test_text_dump_comma_rules(spark):
    text = "2025-03-02 JA raw_labor_cost 1,500 raw_labor_hours 20 LX raw_labor_cost 900 raw_labor_hours 1,234.5"
    rows = inbox.payroll_text_dump(inbox_of(spark, [("payroll/t.txt", text)])).collect()
    # A comma in the cost breaks the match; one in the hours cuts the number.
    assert [(r.warehouse, r.raw_labor_cost, r.raw_labor_hours) for r in rows] == [("LX", Decimal("900.0000"), Decimal("1.0000"))]


def test_bad_payroll_number_stops_the_load(spark):
    bad = '{"2025-01-05": {"JA": {"raw_labor_cost": "12x"}}}'
    with pytest.raises(Exception, match="unparseable raw_labor_cost"):
        inbox.payroll_history_load(inbox_of(spark, [("payroll/bad.json", bad)]))


def test_unreadable_payroll_file_stops_the_load(spark):
    with pytest.raises(Exception, match="does not parse"):
        inbox.payroll_history_load(inbox_of(spark, [("payroll/bad.json", '{"2025-01-05": ')]))


def test_format_routing_reports_instead_of_failing(spark):
    files = [("payroll/a.json", NESTED), ("payroll/b.json", RECORDS), ("payroll/c.txt", TEXT), ("payroll/e.txt", "nothing here")]
    got = {r.path: (r.format, r.rows) for r in inbox.payroll_format_routing(inbox_of(spark, files)).collect()}
    assert got == {"payroll/a.json": ("nested", 1), "payroll/b.json": ("records", 2), "payroll/c.txt": ("text", 1), "payroll/e.txt": ("text", 0)}


GOALS = (
    '{"2024-12-29": {"JA": {"raw_labor_cost/case_goal": ".40", "labor_cost_with_pto/case_goal": "n/a",'
    ' "loaded_labor_cost/case_goal": ".65"}},'
    ' "2025": {"JA": {"raw_labor_cost/case_goal": ".45"}},'
    ' "YTD": {"JA": {"raw_labor_cost/case_goal": ".99"}}}'
)


def test_goal_file_rows(spark):
    rows = inbox.goals_json(inbox_of(spark, [("goals/g.json", GOALS)])).collect()
    got = sorted((r.grain, r.week_start, r.goal_year, r.warehouse, r.raw_labor_cost_per_case_goal,
                  r.labor_cost_with_pto_per_case_goal, r.loaded_labor_cost_per_case_goal) for r in rows)
    assert got == [
        ("period", dt.date(2024, 12, 29), None, "JA", 0.40, None, 0.65),
        ("year", None, 2025, "JA", 0.45, None, None),
    ]


def test_goal_file_that_is_not_an_object_fails(spark):
    with pytest.raises(Exception, match="not a JSON object"):
        inbox.goals_json(inbox_of(spark, [("goals/g.json", "[1, 2]")])).collect()


def test_goal_periods_end_at_next_anchor_or_horizon(spark):
    from sitekpi.operators.goals import expand_goals_weekly, goal_periods

    goals = {"2025-04-06": {"JA": {"raw_labor_cost/case_goal": "1"}}, "2025-11-30": {"JA": {"raw_labor_cost/case_goal": "2"}}}
    dated = inbox.goals_json(inbox_of(spark, [("goals/g.json", json.dumps(goals))])).filter(F.col("grain") == "period")
    periods = {r.period_start: (r.period_end_excl, r.weeks) for r in goal_periods(expand_goals_weekly(dated)).collect()}
    assert periods == {
        dt.date(2025, 4, 6): (dt.date(2025, 11, 30), 34),
        dt.date(2025, 11, 30): (dt.date(2026, 1, 4), 5),
    }
    d = spark.createDataFrame([(dt.date(2025, 4, 6),)], "d date")
    assert d.select(goal_horizon(F.col("d"))).first()[0] == dt.date(2025, 6, 1)


TIMECARD = [
    ("Time report", None, None, None),
    (None, "Picker", None, None),
    (None, "Counter Date", "Total Hours", "Pay Rate Amount"),
    (None, "8/4/2025", "8", "1,200.50"),
    (None, "Subtotal", "8", "1,200.50"),
    (None, "Loader", None, None),
    (None, "8/5/2025", "7.5", "180"),
    (None, "8/6/2025", None, "180"),
    (None, "2025-08-07", "6 hrs", "$150"),
]


def test_timecard_export_cleaning_and_rejects(spark):
    lines = spark.createDataFrame(
        [("timecards/LX/export_1.csv", i + 1, *r) for i, r in enumerate(TIMECARD)],
        "path string, line_no int, c0 string, c1 string, c2 string, c3 string",
    )
    kept = [(r.job_title, r.date, r.total_hours, r.pay_rate_amount) for r in timecards.timecard_cleaning(lines).orderBy("line_no").collect()]
    assert kept == [
        ("Picker", dt.date(2025, 8, 4), Decimal("8.0000"), Decimal("1200.5000")),
        ("Loader", dt.date(2025, 8, 5), Decimal("7.5000"), Decimal("180.0000")),
    ]
    rejected = {r.line_no: r.reason for r in timecards.timecard_rejected_lines(lines).collect()}
    assert rejected == {5: "bad_date", 9: "bad_hours"}
    totals = timecards.labor_range_totals(timecards.timecard_cleaning(lines), "LX", dt.date(2025, 8, 3), dt.date(2025, 8, 9)).first()
    assert (totals.total_hours, totals.total_pay) == (Decimal("15.5000"), Decimal("1380.5000"))
    empty = timecards.labor_range_totals(timecards.timecard_cleaning(lines), "JA", dt.date(2025, 8, 3), dt.date(2025, 8, 9)).first()
    assert (empty.total_hours, empty.total_pay) == (Decimal("0"), Decimal("0"))


def test_last_closed_week(spark):
    assert last_closed_week_start_py(dt.date(2025, 1, 11)) == dt.date(2024, 12, 29)
    assert last_closed_week_start_py(dt.date(2025, 1, 12)) == dt.date(2025, 1, 5)
    df = spark.createDataFrame([(dt.date(2025, 1, 11),), (dt.date(2025, 1, 12),)], "d date")
    assert [r[0] for r in df.select(last_closed_week_start(F.col("d"))).collect()] == [dt.date(2024, 12, 29), dt.date(2025, 1, 5)]


def test_round_half_even_at_six_places(spark):
    df = spark.createDataFrame([(0.0000025,), (1.0000005,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 6)).collect()] == [0.000002, 1.000001]


def test_fiscal_week_reasons(spark):
    out = {r.date: (r.week_number, r.reason) for r in fiscal_week_check(dim_time(spark), fiscal_days(spark), 2025).collect()}
    assert out[dt.date(2024, 12, 29)] == (1, None)
    assert out[dt.date(2025, 1, 6)] == (None, "unaligned")
    assert out[dt.date(2024, 12, 22)] == (None, "before_start")
    assert out[dt.date(2026, 1, 4)] == (54, None)
    with pytest.raises(Exception, match="no fiscal week"):
        fiscal_week_check(dim_time(spark), fiscal_days(spark), 2025, strict=True).collect()


def test_site_totals_replace_stale_totals_and_are_idempotent(spark):
    rows = [
        (2025, dt.date(2025, 1, 5), "JA", 10.0, 1.0, None, 2.0),
        (2025, dt.date(2025, 1, 5), "SP", 5.0, None, None, 3.0),
        (2025, dt.date(2025, 1, 5), "total", 999.0, 999.0, 999.0, 999.0),
        (None, dt.date(2025, 1, 12), "JA", 1.0, 1.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "acc_year int, week_start date, warehouse string, sales double, cases double, raw_labor_cost double, raw_labor_hours double")
    once = site_totals(df)
    twice = site_totals(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    total = [r for r in once.collect() if r.warehouse == "TOTAL"]
    assert [(r.sales, r.cases, r.raw_labor_cost, r.raw_labor_hours) for r in total] == [(15.0, 1.0, 0.0, 5.0)]


def test_csv_round_trip_latin1_and_sniffed_separator(spark, tmp_path):
    # Names made up for the test: accents, trailing blanks, commas, empty and NULL.
    rows = [(1, "Café Ñandú ", "N"), (2, "A, B and C", None), (3, "", "S"), (4, None, None)]
    df = spark.createDataFrame(rows, "customer_key long, customer_name string, division string")
    write_csv(df, str(tmp_path / "c"), encoding="ISO-8859-1")
    back = read_csv(spark, str(tmp_path / "c"), "customer_key long, customer_name string, division string", encoding="ISO-8859-1")
    assert sorted(map(tuple, back.collect())) == [(1, "Café Ñandú ", "N"), (2, "A, B and C", None), (3, None, "S"), (4, None, None)]
    df.write.option("header", True).option("sep", "\t").csv(str(tmp_path / "t"))
    sniffed = read_csv_sniffed(spark, str(tmp_path / "t"), df.schema)
    assert sniffed.count() == 4
