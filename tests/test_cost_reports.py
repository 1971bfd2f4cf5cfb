"""Reports without reference SQL: crossed transfers, hours for the work done, and goal files that load again."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitekpi import jobs
from sitekpi.plans.annual_report import goals_history_load
from sitekpi.plans.productivity import crossed_transfers, fitted_hours
from sitekpi.sources.inbox import GOAL_METRICS
from sitekpi.sources.tables import Tables

DAY = dt.date(2025, 3, 1)


def transfer_tables(spark, shipments):
    """``shipments``: (day or number, from, to, product, quantity), each with a header of its own."""
    heads = [(i, int(d.strftime("%Y%m%d")) if isinstance(d, dt.date) else d, a, b) for i, (d, a, b, _, _) in enumerate(shipments)]
    lines = [(i, 1, p, q) for i, (_, _, _, p, q) in enumerate(shipments)]
    return Tables.from_frames(
        spark,
        {
            "xfer_header": spark.createDataFrame(heads, "reference_number long, ship_date long, transfer_from_warehouse string, transfer_to_warehouse string"),
            "xfer_detail": spark.createDataFrame([*lines, *lines[:3]], "reference_number long, line_number int, product long, ship_quantity int").withColumn("ship_quantity", F.col("ship_quantity").cast("decimal(18,4)")),
            "product_master": spark.createDataFrame([(1, "Rice")], "product long, description string"),
        },
    )


def most_matches(one: list[int], other: list[int]) -> int:
    """Largest number of pairs of single goods, by augmenting paths; days are given as numbers."""
    partner: dict[int, int] = {}

    def place(i, tried):
        for j, day in enumerate(other):
            if abs(day - one[i]) <= 28 and j not in tried:
                tried.add(j)
                if j not in partner or place(partner[j], tried):
                    partner[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(one)))


def test_crossed_transfers_match_as_much_as_can_be(spark):
    rng = random.Random(5)
    shipments = [(DAY + dt.timedelta(days=rng.randrange(140)), *rng.choice([("A", "B"), ("B", "A"), ("b", "A"), ("A", "b")]), rng.randrange(1, 7), rng.randrange(0, 5)) for _ in range(260)]
    odd = [(20250231, "A", "B", 1, 4), (None, "B", "A", 1, 4), (DAY, "A", "A", 1, 4), (DAY, None, "B", 1, 4), (DAY, "A", "B", 99, 4), (DAY, "A", "B", 1, None), (DAY, "B", "A", 1, -3)]
    goods = defaultdict(lambda: ([], []))
    for day, a, b, product, quantity in [*shipments, odd[4]]:
        goods[product, min(a, b), max(a, b)][a > b].extend([(day - DAY).days] * quantity)
    wanted = {k: (len(x), len(y), most_matches(x, y)) for k, (x, y) in goods.items() if x and y}
    rows = crossed_transfers(transfer_tables(spark, [*shipments, *odd])).collect()
    assert {(r.product, r.warehouse_a, r.warehouse_b): (r.a_to_b, r.b_to_a, r.crossed) for r in rows} == wanted
    assert {r.description for r in rows if r.product == 1} == {"Rice"} and {r.description for r in rows if r.product != 1} == {None}
    assert any(0 < c < min(a, b) for a, b, c in wanted.values())


def test_expected_hours_are_the_least_squares_fit(spark, sf01):
    rows = jobs.volume_adjusted_hours(spark, sf01).toPandas()
    assert len(rows) and rows["expected_hours"].notna().all()
    for _, site in rows.groupby("warehouse"):
        work = np.column_stack([np.ones(len(site)), site[["cases", "weight", "lines"]].astype(float)])
        left = site["actual_hours"].astype(float) - site["expected_hours"]
        # What is left over is at right angles to every column, and the fit is made of the columns.
        assert np.all(np.abs(work.T @ left) <= 1e-8 * np.linalg.norm(work, axis=0) * np.linalg.norm(site["actual_hours"].astype(float)))
        scaled = work / np.linalg.norm(work, axis=0)
        assert np.allclose(scaled @ np.linalg.lstsq(scaled, site["expected_hours"], rcond=None)[0], site["expected_hours"])


@pytest.mark.parametrize("weeks, wanted", [([(5, 10, 1, 40)], [40]), ([(5, 10, 1, 40), (5, 10, 1, 50)], [45, 45]), ([(1, 2, 0, 10), (2, 4, 0, 20), (3, 6, 0, 33)], [9.5, 21, 32.5])])
def test_every_week_has_expected_hours(weeks, wanted):
    """A single week, columns that never vary, and weight that follows from cases."""
    import pandas as pd

    site = pd.DataFrame(weeks, columns=["cases", "weight", "lines", "actual_hours"]).assign(week_start=DAY, warehouse="JA")
    for unit in (1, 0.4536):
        assert np.allclose(fitted_hours(site.assign(weight=site["weight"] * unit))["expected_hours"], wanted)


def test_written_goals_load_again(spark, sf01, tmp_path):
    goals = jobs.next_year_goal_file(spark, sf01, out_dir=str(tmp_path / "goals"))
    (file,) = Path(tmp_path, "goals").glob("part-*")
    content = file.read_bytes()
    inbox = spark.createDataFrame([("goals/next.json", dt.datetime(2026, 1, 1), len(content), bytearray(content))], "path string, received_at timestamp, length long, content binary")
    columns = ["warehouse", "period_start", *GOAL_METRICS.values()]
    loaded = {tuple(r) for r in goals_history_load(inbox).select(*columns).collect()}
    assert loaded == {tuple(r) for r in goals.select(*columns).collect()} and len(loaded) == 72
