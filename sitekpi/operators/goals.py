"""Goal operators: period expansion, plan and prior-year goals, weighted TOTAL goals, rescaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitekpi.functions.dates import goal_horizon
from sitekpi.functions.text import relabel_sites
from sitekpi.operators.kpis import is_total

GOAL_COLUMNS = (
    "raw_labor_cost_per_case_goal",
    "labor_cost_with_pto_per_case_goal",
    "loaded_labor_cost_per_case_goal",
)

# Actual per-case cost measured against each goal column.
GOAL_ACTUALS = {
    "raw_labor_cost_per_case_goal": "raw_labor_cost_per_case",
    "labor_cost_with_pto_per_case_goal": "labor_cost_with_pto_per_case",
    "loaded_labor_cost_per_case_goal": "loaded_labor_cost_per_case",
}


def goal_period_bounds(dated_goals: DataFrame) -> DataFrame:
    """(period_start, period_end_excl) for each distinct anchor date.

    A period ends at the next anchor over all sites and files; the last one at the
    first Sunday on or after the 1st of the month after next. The ``lead`` runs over
    the distinct anchor dates only, a calendar-sized set, so its single ordered
    partition stays small however many goal rows there are.
    """
    anchors = dated_goals.select(F.col("week_start").alias("period_start")).filter(F.col("period_start").isNotNull()).distinct()
    nxt = F.lead("period_start").over(Window.orderBy("period_start"))
    return anchors.select("period_start", F.coalesce(nxt, goal_horizon(F.col("period_start"))).alias("period_end_excl"))


def expand_goals_weekly(dated_goals: DataFrame) -> DataFrame:
    """Repeat each anchor's goals every 7 days up to, not including, the period end.

    Input: dated goal rows (week_start = anchor, warehouse, goal columns). A site
    absent at an anchor has no rows in that period.
    """
    bounds = goal_period_bounds(dated_goals)
    weeks = bounds.select(
        "period_start",
        "period_end_excl",
        F.explode(
            F.sequence(F.col("period_start"), F.date_sub(F.col("period_end_excl"), 1), F.expr("INTERVAL 7 DAYS"))
        ).alias("week_start"),
    )
    goals = dated_goals.select(F.col("week_start").alias("period_start"), "warehouse", *GOAL_COLUMNS)
    return weeks.join(goals, "period_start").select("week_start", "warehouse", "period_start", "period_end_excl", *GOAL_COLUMNS)


def goal_periods(weekly_goals: DataFrame) -> DataFrame:
    """Per anchor: exclusive end, number of weeks and number of sites it covers."""
    return weekly_goals.groupBy("period_start").agg(
        F.first("period_end_excl").alias("period_end_excl"),
        F.countDistinct("week_start").cast("bigint").alias("weeks"),
        F.countDistinct("warehouse").cast("bigint").alias("sites"),
    )


def attach_plan_goals(kpis: DataFrame, weekly_goals: DataFrame, acc_year: int, bounds: DataFrame, labels: dict) -> DataFrame:
    """Left-join the plan goals of one fiscal year, clipped to that year's weeks.

    ``bounds`` holds (acc_year, start, end_excl). Goal sites are relabelled like the
    KPI table (SP goals serve HA rows).
    """
    yb = bounds.filter(F.col("acc_year") == acc_year).select("start", "end_excl")
    clipped = (
        weekly_goals.join(F.broadcast(yb), (F.col("week_start") >= F.col("start")) & (F.col("week_start") < F.col("end_excl")))
        .select(
            "week_start",
            relabel_sites(F.col("warehouse"), labels).alias("warehouse"),
            *[F.col(g).alias(f"_{g}") for g in GOAL_COLUMNS],
        )
    )
    return _fill_goals(kpis, clipped, acc_year)


def _fill_goals(kpis: DataFrame, goal_rows: DataFrame, acc_year: int) -> DataFrame:
    joined = kpis.join(goal_rows, ["week_start", "warehouse"], "left")
    in_year = F.col("acc_year") == F.lit(acc_year)
    return joined.withColumns(
        {g: F.when(in_year, F.col(f"_{g}")).otherwise(F.col(g)) for g in GOAL_COLUMNS}
    ).drop(*[f"_{g}" for g in GOAL_COLUMNS])


def prior_year_goal_rows(kpis: DataFrame, week_numbers: DataFrame, acc_year: int) -> DataFrame:
    """Goals for ``acc_year`` weeks: the same site's actual per-case costs in the same fiscal
    week number of the year before. Matched by week number, never by position.

    ``week_numbers`` maps week_start to acc_week_number. Output: week_start,
    warehouse, acc_week_number and the three goals (NULL without a match).
    """
    numbered = kpis.join(week_numbers.select("week_start", "acc_week_number"), "week_start", "left")
    current = numbered.filter(F.col("acc_year") == acc_year).select("week_start", "warehouse", "acc_week_number")
    prior = numbered.filter(F.col("acc_year") == acc_year - 1).select(
        "warehouse",
        "acc_week_number",
        *[F.col(a).alias(g) for g, a in GOAL_ACTUALS.items()],
    )
    # Keys (warehouse, week number) are unique within a year; keep the earliest week if not.
    prior = prior.groupBy("warehouse", "acc_week_number").agg(*[F.first(g).alias(g) for g in GOAL_COLUMNS])
    return current.join(prior, ["warehouse", "acc_week_number"], "left").select(
        "week_start", "warehouse", "acc_week_number", *GOAL_COLUMNS
    )


def attach_prior_year_goals(kpis: DataFrame, week_numbers: DataFrame, acc_year: int) -> DataFrame:
    rows = prior_year_goal_rows(kpis, week_numbers, acc_year).select(
        "week_start", "warehouse", *[F.col(g).alias(f"_{g}") for g in GOAL_COLUMNS]
    )
    return _fill_goals(kpis, rows, acc_year)


def weighted_total_goals(panel: DataFrame, weight: Column, zero_without_goals: bool = False, by=("acc_year", "week_start")) -> DataFrame:
    """Overwrite each TOTAL goal with sum(site weight x goal) / the TOTAL row's weight.

    Sites without the goal still count in the denominator (the TOTAL weight). NULL
    when the TOTAL weight is 0 or NULL; when no site has the goal the result is NULL,
    or 0 with ``zero_without_goals``. The window spans one week's rows (the sites and
    TOTAL), so it is small whatever the table size.
    """
    w = Window.partitionBy(*by)
    site = ~is_total(F.col("warehouse"))
    out = panel
    for g in GOAL_COLUMNS:
        num = F.sum(F.when(site & F.col(g).isNotNull(), weight.cast("double") * F.col(g))).over(w)
        has = F.count(F.when(site, F.col(g))).over(w)
        ratio = F.try_divide(num, weight.cast("double"))
        total_goal = F.when(has > 0, ratio)
        if zero_without_goals:
            total_goal = F.when(has > 0, ratio).when(weight.cast("double") != 0, F.lit(0.0))
        out = out.withColumn(g, F.when(is_total(F.col("warehouse")), total_goal).otherwise(F.col(g)))
    return out


def rescale_goals(panel: DataFrame, acc_year: int) -> DataFrame:
    """Multiply ``acc_year`` goals by cases / all_cases (NULL if either is NULL or all_cases is 0)."""
    ratio = F.try_divide(F.col("cases").cast("double"), F.col("all_cases").cast("double"))
    in_year = F.col("acc_year") == F.lit(acc_year)
    return panel.withColumns({g: F.when(in_year, F.col(g) * ratio).otherwise(F.col(g)) for g in GOAL_COLUMNS})


def with_goal_columns(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns({g: F.lit(None).cast("double") for g in GOAL_COLUMNS})
