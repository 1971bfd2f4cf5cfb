"""Jobs against independent DuckDB statements of what they return, at scale 0.01."""

from __future__ import annotations

import pytest

from sitekpi import jobs
from sitekpi.operators import sales
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.fixture
def no_broadcasts(spark):
    """Every join as a shuffle join: no broadcasts by size."""
    old_auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_auto)
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_cost_bridge_effects_add_up_to_the_total_change(spark, sf01):
    from pyspark.sql import functions as F

    bridge = jobs.weekly_cost_bridge(spark, sf01)
    per_week = bridge.groupBy("week_start", "prev_week_start").agg(
        F.sum(F.col("mix_effect") + F.col("rate_effect")).alias("effects")
    )
    total = jobs.weekly_labor_kpis(spark, sf01).filter(F.col("warehouse") == "TOTAL")
    cur = total.select("week_start", F.col("loaded_labor_cost_per_case").alias("c"))
    prev = total.select(F.col("week_start").alias("prev_week_start"), F.col("loaded_labor_cost_per_case").alias("p"))
    rows = per_week.join(cur, "week_start").join(prev, "prev_week_start").collect()
    assert rows
    for r in rows:
        assert abs(r.effects - ((r.c or 0.0) - (r.p or 0.0))) < 1e-3, r
