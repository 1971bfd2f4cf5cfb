"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the input tables (``<data_dir>/<table>.parquet``) and returns a
DataFrame; jobs that write files put them in a fresh folder below the cluster's
shared folder (``spark.checkpoint.dir``). Run parameters default to the standard
weekly run (:data:`sitekpi.config.DEFAULT_CONFIG`) and can be overridden.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitekpi.config import DEFAULT_CONFIG, ReportConfig
from sitekpi.operators import calendar, sales, transfers
from sitekpi.operators.dims import days_between
from sitekpi.operators.goals import GOAL_COLUMNS, goal_periods as goal_period_table
from sitekpi.operators.kpis import TOTAL_MEASURES, site_totals as replace_site_totals
from sitekpi.operators.report import display_header, goal_status_long, older_layout, report_layout as display_layout, report_order, ytd_summary as ytd_rows
from sitekpi.plans import annual_report, audits, estimates, forecast, goal_file, legacy, productivity, reconciliation, refresh, revisions, weekly_kpis
from sitekpi.session import materialize, new_work_dir
from sitekpi.sources import files, goal_checks, inbox, timecards
from sitekpi.sources.tables import Tables

UTC = dt.timezone.utc

# First weekly run of the report.
FIRST_RUN = dt.date(2025, 1, 8)

# Time of the previous weekly run, for restatement checks.
PREVIOUS_RUN = dt.datetime(2026, 1, 14, 0, 0, tzinfo=UTC)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _csv(spark: SparkSession, df: DataFrame, label: str, order: tuple[str, ...], out_dir: str | None) -> DataFrame:
    """Replace the header CSV in ``out_dir`` (a fresh folder if not given) with ``df``; rows in ``order``."""
    rows = materialize(df, label).orderBy(*order)
    files.write_csv(rows, out_dir or new_work_dir(spark, f"{label}_file"))
    return rows


def _parts(spark: SparkSession, report: DataFrame, label: str, out_dir: str | None, keys=("acc_year", "warehouse")) -> DataFrame:
    """Replace the report parts in ``out_dir`` (a fresh folder if not given) with ``report``, which is computed once."""
    rows = materialize(report, label)
    files.write_report_parts(rows, out_dir or new_work_dir(spark, label), keys=keys)
    return report_order(rows, keys)


def _yearly_report(spark: SparkSession, data_dir: str, cfg: ReportConfig) -> DataFrame:
    t = _t(spark, data_dir)
    return annual_report.annual_goal_report(weekly_kpis.weekly_labor_kpis(t, cfg), t, cfg)


# ------------------------------------------------------------------ extracts


def weekly_sales_extract(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Weekly net sales and shipped cases per reporting site over the closed weeks, by week.

    The extract file in ``out_dir`` is replaced (header CSV, rows by week).
    """
    extract = sales.weekly_sales_extract(_t(spark, data_dir), cfg)
    return _csv(spark, extract, "weekly_sales", ("week_start", "warehouse"), out_dir)


def fiscal_calendar_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fiscal year, week start and week number of every fiscal week, also written as a file."""
    weeks = calendar.fiscal_calendar_extract(_t(spark, data_dir).fiscal_days)
    return _csv(spark, weeks, "fiscal_calendar", ("week_start",), out_dir)


def closed_weeks_filter(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact rows dated from the report start through the end of the last closed week."""
    return sales.closed_weeks_filter(_t(spark, data_dir), cfg)


def last_closed_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every calendar day taken as run date: last closed week start and window end."""
    return calendar.last_closed_week(_t(spark, data_dir).dim_time)


def fiscal_week_check(spark: SparkSession, data_dir: str, acc_year: int = 2025, strict: bool = False) -> DataFrame:
    """Fiscal week number of each calendar date within one fiscal year, or why it has none."""
    t = _t(spark, data_dir)
    return calendar.fiscal_week_check(t.dim_time, t.fiscal_days, acc_year, strict)


def late_sales_restatement(
    spark: SparkSession, data_dir: str, previous_run: dt.datetime = PREVIOUS_RUN, cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Weekly site sums that changed because fact rows arrived after the previous run."""
    return sales.late_sales_restatement(_t(spark, data_dir), cfg, previous_run)


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: fact rows, distinct rows and extra copies."""
    return sales.duplicate_delivery_audit(_t(spark, data_dir).fact_sales)


def sales_reconciliation(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every delivered sales row as reported, or as left out and why, per week and warehouse."""
    return reconciliation.sales_reconciliation(_t(spark, data_dir), cfg)


# ------------------------------------------------------------------ transfers


def transfer_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped against received quantity per week and transfer route."""
    return reconciliation.transfer_losses(_t(spark, data_dir))


def crossed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods that two warehouses shipped to each other within four weeks."""
    return productivity.crossed_transfers(_t(spark, data_dir))


def outbound_transfer_lines(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transfer lines that count as outbound site-to-site shipments in the window."""
    return transfers.outbound_transfer_lines(_t(spark, data_dir), cfg)


def daily_transfers(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Received transfer quantity per ship date and sending site."""
    return transfers.daily_transfers(transfers.outbound_transfer_lines(_t(spark, data_dir), cfg))


def weekly_transfers(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outbound transfer quantity per sales week and sending site (long form)."""
    t = _t(spark, data_dir)
    return transfers.weekly_transfers(transfers.daily_transfers(transfers.outbound_transfer_lines(t, cfg)), t.dim_time)


def weekly_transfer_table(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Wide weekly table of outbound transfer quantities per sending site, with fiscal year.

    All sites come from one scan of the transfer tables. The transfer extract file in
    ``out_dir`` is replaced.
    """
    return _csv(spark, weekly_kpis.transfer_table(_t(spark, data_dir), cfg), "weekly_transfers", ("week_start",), out_dir)


def sales_with_transfers(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly site sales with the site's outbound transfer cases attached."""
    t = _t(spark, data_dir)
    return transfers.sales_with_transfers(sales.weekly_sales_extract(t, cfg), weekly_kpis.transfer_table(t, cfg), cfg)


# ------------------------------------------------------------------ inbox files


def payroll_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested payroll documents flattened to one row per week, site and document."""
    return inbox.payroll_nested_json(_t(spark, data_dir).inbox_files).select(
        "path", "week_start", "warehouse", "position", "raw_labor_cost", "raw_labor_hours"
    )


def payroll_record_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll record lists with field aliases resolved."""
    return inbox.payroll_record_json(_t(spark, data_dir).inbox_files).select(
        "path", "position", "week_start", "warehouse", "raw_labor_cost", "raw_labor_hours"
    )


def payroll_text_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pasted free-text payroll summaries parsed into rows."""
    return inbox.payroll_text_dump(_t(spark, data_dir).inbox_files).select(
        "path", "position", "week_start", "warehouse", "raw_labor_cost", "raw_labor_hours"
    )


def payroll_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly payroll per site from all payroll files, later restatements winning."""
    return inbox.payroll_history_load(_t(spark, data_dir).inbox_files)


def payroll_format_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payroll file: detected format, rows and covered weeks."""
    return inbox.payroll_format_routing(_t(spark, data_dir).inbox_files)


def payroll_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(week, site) keys that occur more than once across payroll rows of all files."""
    return inbox.payroll_duplicate_keys(inbox.payroll_rows(_t(spark, data_dir).inbox_files, strict=False))


def goals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated and annual goal rows per site."""
    return inbox.goals_json(_t(spark, data_dir).inbox_files)


def annual_goal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual goal rows, kept apart from dated goals."""
    return inbox.annual_goal_rows(inbox.goals_json(_t(spark, data_dir).inbox_files))


def goals_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated goals expanded from period anchors to one row per week and site."""
    return annual_report.goals_history_load(_t(spark, data_dir).inbox_files).select(
        "week_start", "warehouse", "period_start", *GOAL_COLUMNS
    )


def goal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal periods: anchor, exclusive end, weeks and sites covered."""
    return goal_period_table(annual_report.goals_history_load(_t(spark, data_dir).inbox_files))


def goal_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal values that a later goal file changed against the ones in force."""
    return goal_checks.goal_file_diff(_t(spark, data_dir).inbox_files)


def goal_rejected_values(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Goal file values that loading skips or blanks, with the reason; ``strict`` stops on bad labels."""
    return goal_checks.goal_rejected_values(_t(spark, data_dir).inbox_files, strict)


# ------------------------------------------------------------------ KPI table and report


def customer_cost_to_serve(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labor cost of serving each customer per fiscal year and site, against its sales."""
    return reconciliation.customer_cost_to_serve(_t(spark, data_dir), cfg)


def weekly_labor_kpis(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Flagship weekly KPI table per site and network TOTAL.

    A repeated payroll key stops the job. The weekly KPI file in ``out_dir`` is
    replaced (header CSV).
    """
    kpis = weekly_kpis.weekly_labor_kpis(_t(spark, data_dir), cfg)
    return _csv(spark, kpis, "weekly_kpis", ("week_start", "warehouse"), out_dir)


def transfer_adjusted_kpis(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly KPI table with outbound transfer cases counted into all cases."""
    return weekly_kpis.transfer_adjusted_kpis(_t(spark, data_dir), cfg)


def annual_goal_report(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Per fiscal year and site: weekly rows with goals and status plus a YTD row.

    Sites alphabetically, weeks ascending, YTD last. The report is also written to
    ``out_dir``, one part per fiscal year and site.
    """
    return _parts(spark, _yearly_report(spark, data_dir, cfg), "yearly_report", out_dir)


def transfer_adjusted_report(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Yearly goal report built on the transfer-adjusted KPI table.

    The report is also written to ``out_dir``, one part per fiscal year and site.
    """
    t = _t(spark, data_dir)
    report = annual_report.annual_goal_report(weekly_kpis.full_transfer_adjusted_kpis(t, cfg), t, cfg)
    return _parts(spark, report, "transfer_adjusted_report", out_dir).select(
        "acc_year",
        "warehouse",
        "row_type",
        "week_start",
        "all_cases",
        "raw_labor_cost_per_case",
        "raw_labor_cost_per_case_goal",
        "raw_labor_cost_per_case_status",
        "loaded_labor_cost_per_case",
        "loaded_labor_cost_per_case_goal",
        "loaded_labor_cost_per_case_status",
    )


def goal_status(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Met/over status of each weekly and YTD cost per case against its goal, one row per measure."""
    return goal_status_long(_yearly_report(spark, data_dir, cfg))


def ytd_summary(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-to-date totals, rates and case-weighted goals per fiscal year and site."""
    report = _yearly_report(spark, data_dir, cfg)
    return ytd_rows(report.filter(F.col("row_type") == "WEEK"))


def weighted_total_goals(spark: SparkSession, data_dir: str, acc_year: int = 2025, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Network TOTAL weekly goals of a plan year: case-weighted mean of site goals."""
    t = _t(spark, data_dir)
    return annual_report.weighted_total_goal_rows(weekly_kpis.weekly_labor_kpis(t, cfg), t, cfg, acc_year)


def prior_year_goals(spark: SparkSession, data_dir: str, acc_year: int = 2026, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Goals of a year's weeks from the prior year's actual per-case costs, by week number."""
    t = _t(spark, data_dir)
    return annual_report.prior_year_goals(weekly_kpis.weekly_labor_kpis(t, cfg), t, acc_year)


def goal_gap_trend(spark: SparkSession, data_dir: str, weeks: int = 4, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly raw cost-per-case gap to goal per site, with a rolling mean and over-goal count."""
    return audits.goal_gap_trend(_yearly_report(spark, data_dir, cfg), weeks)


def site_cost_outliers(
    spark: SparkSession, data_dir: str, factor: float = 1.5, trailing_weeks: int = 8, cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Weeks where a site's raw cost per case departs from its trailing median by more than ``factor``."""
    return audits.site_cost_outliers(weekly_kpis.weekly_labor_kpis(_t(spark, data_dir), cfg), factor, trailing_weeks)


def weekly_cost_bridge(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Week-over-week change in network loaded cost per case split into site mix and site rates."""
    return audits.weekly_cost_bridge(weekly_kpis.weekly_labor_kpis(_t(spark, data_dir), cfg))


def report_layout(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The yearly report with display headers in a fixed order."""
    return display_layout(_yearly_report(spark, data_dir, cfg))


def site_totals_of(panel: DataFrame) -> DataFrame:
    """Network TOTAL rows rebuilt from the site rows of a weekly panel."""
    return replace_site_totals(panel, TOTAL_MEASURES, ("acc_year", "week_start"))


def period_summary(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labor productivity per fiscal period and site, rates from summed amounts."""
    t = _t(spark, data_dir)
    return audits.period_summary(weekly_kpis.weekly_labor_kpis(t, cfg), t.fiscal_days)


def table_profile(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Profile of the weekly KPI table, overall and per site."""
    return audits.table_profile(weekly_kpis.weekly_labor_kpis(_t(spark, data_dir), cfg))


def kpi_head_tail(spark: SparkSession, data_dir: str, n: int = 10, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last rows of the weekly KPI table in week and site order."""
    kpis = weekly_kpis.weekly_labor_kpis(_t(spark, data_dir), cfg)
    return audits.head_tail(kpis, ["week_start", "warehouse"], n).select(
        "end", F.col("rank").cast("int").alias("rank"), "week_start", "warehouse", "raw_labor_cost_per_case"
    )


def site_week_coverage(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every closed week and site: which inputs are present."""
    t = _t(spark, data_dir)
    return audits.site_week_coverage(
        t,
        cfg,
        sales.weekly_sales_extract(t, cfg),
        inbox.payroll_history_load(t.inbox_files),
        annual_report.goals_history_load(t.inbox_files),
        weekly_transfers(spark, data_dir, cfg),
    )


def kpi_upsert_merge(
    spark: SparkSession,
    data_dir: str,
    stored_as_of: dt.date = dt.date(2026, 1, 14),
    cfg: ReportConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge this run's KPI rows into the stored KPI table and tag each row's change.

    The store in ``out_dir`` holds one folder per version and is read at its last
    published one; a stopped merge publishes nothing. An empty store first gets the run of
    ``stored_as_of`` over the facts and files that had arrived by then.
    """
    t = _t(spark, data_dir)
    root = out_dir or new_work_dir(spark, "kpi_store")
    stored_path = refresh.latest_run(spark, root)
    if stored_path is None:
        cut = F.lit(dt.datetime.combine(stored_as_of, dt.time(0, 0), tzinfo=UTC)).cast("timestamp")
        fact_then = t.fact_sales.filter(F.col("loaded_at") < cut)
        inbox_then = t.inbox_files.filter(F.col("received_at") < cut)
        first = weekly_kpis.weekly_labor_kpis(t, cfg.with_(as_of=stored_as_of), fact=fact_then, inbox=inbox_then)
        stored_path = _store_version(spark, root, first)
    merged = audits.merge_kpis(files.read_csv(spark, stored_path, refresh.KPI_SCHEMA), weekly_kpis.weekly_labor_kpis(t, cfg))
    merged = materialize(merged, "kpi_merge")
    _store_version(spark, root, merged.select(*refresh.KPI_SCHEMA.fieldNames()))
    return merged.select("acc_year", "week_start", "warehouse", "all_cases", "sales", "raw_labor_cost", "raw_labor_cost_per_case", "change")


def _store_version(spark: SparkSession, root: str, kpis: DataFrame) -> str:
    path = f"{root}/version={uuid.uuid4().hex[:12]}"
    files.write_csv(kpis, path)
    refresh.publish(spark, root, path)
    return path


def weekly_refresh(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_root: str | None = None) -> DataFrame:
    """The weekly run: extracts, KPI table and yearly report, published as one run."""
    root = out_root or new_work_dir(spark, "weekly_refresh")
    refresh.run_weekly_refresh(spark, data_dir, root, cfg)
    return refresh.published_report(spark, root)


def partitioned_report_sink(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None) -> DataFrame:
    """Write the yearly report as one folder per (year, site); return rows per part."""
    path = out_dir or new_work_dir(spark, "report_parts")
    files.write_report_parts(_yearly_report(spark, data_dir, cfg), path)
    return files.report_part_counts(spark, path)


def report_readback(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None) -> DataFrame:
    """Write the yearly report in parts, then read every part back with typed weeks."""
    path = out_dir or new_work_dir(spark, "report_parts")
    files.write_report_parts(_yearly_report(spark, data_dir, cfg), path)
    back = files.read_report_parts(spark, path)
    return back.select(
        F.col("acc_year").cast("int").alias("acc_year"),
        "warehouse",
        "row_type",
        F.col("week_start").cast("date").alias("week_start"),
        "raw_labor_cost_per_case",
        "raw_labor_cost_per_case_status",
    )


def csv_sink(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None) -> DataFrame:
    """Overwrite a header CSV with the KPI table and read it back with the KPI schema."""
    path = out_dir or new_work_dir(spark, "kpi_csv")
    files.write_csv(weekly_kpis.weekly_labor_kpis(_t(spark, data_dir), cfg), path)
    back = files.read_csv(spark, path, refresh.KPI_SCHEMA)
    return back.select("acc_year", "week_start", "warehouse", "raw_labor_cost_per_case")


# ------------------------------------------------------------------ legacy chain


def sales_detail(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact lines through all five dimensions for the closed weeks."""
    return sales.sales_detail(_t(spark, data_dir), cfg)


def dense_sales_grid(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every observed week x every observed site, zero-filled, with sales per case.

    Input rows join only the time, customer and site dimensions (no product filter).
    """
    t = _t(spark, data_dir)
    detail = sales.exclude_customers(sales.sales_detail_basic(t, cfg), cfg.excluded_customers)
    return sales.dense_sales_grid(detail)


def legacy_sales_extract(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Older extract: full star-schema detail, then the dense week x site grid.

    The grid file and the detail file are also written to ``out_dir`` (header CSVs).
    """
    detail, grid = legacy.legacy_sales_grid(_t(spark, data_dir), cfg)
    legacy.write_legacy_extract(detail, grid, out_dir or new_work_dir(spark, "legacy_extract"))
    return grid


def legacy_labor_kpis(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Older weekly KPI table (totals before joining, weekly goals, no fiscal year).

    Repeated payroll or goal keys stop the job. The enriched KPI file in ``out_dir`` is
    replaced.
    """
    return _csv(spark, legacy.legacy_labor_kpis(_t(spark, data_dir), cfg), "legacy_kpis", ("week_start", "warehouse"), out_dir)


def legacy_goal_report(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Older report: weekly rows with recomputed TOTAL goals and an all-time row per site.

    One part per site is also written to ``out_dir``.
    """
    report = legacy.legacy_goal_report(legacy.legacy_labor_kpis(_t(spark, data_dir), cfg), cfg)
    return _parts(spark, report, "legacy_report", out_dir, keys=("warehouse",))


def older_layout_of(spark: SparkSession, kpis: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None) -> DataFrame:
    """A legacy KPI table in the older report's layout; the written file has readable headers."""
    report = older_layout(kpis, cfg.site_labels)
    files.write_csv(report.toDF(*map(display_header, report.columns)), out_dir or new_work_dir(spark, "older_layout"))
    return report


def oldest_weekly_report(
    spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Oldest report's weekly totals with the plain mean of site sales per case.

    One part per site (its grid rows) and one totals part are also written to ``out_dir``.
    """
    _, grid = legacy.legacy_sales_grid(_t(spark, data_dir), cfg)
    totals = legacy.oldest_weekly_report(grid)
    legacy.write_oldest_report(grid, totals, out_dir or new_work_dir(spark, "oldest_report"))
    return totals


def legacy_refresh(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, out_root: str | None = None) -> str:
    """Run the older chain end to end into a fresh folder; returns the folder."""
    root = out_root or new_work_dir(spark, "legacy_run")
    legacy_sales_extract(spark, data_dir, cfg, f"{root}/extract")
    legacy_labor_kpis(spark, data_dir, cfg, f"{root}/enriched_kpis")
    legacy_goal_report(spark, data_dir, cfg, f"{root}/report")
    oldest_weekly_report(spark, data_dir, cfg, f"{root}/oldest_report")
    return root


def customer_drilldown(
    spark: SparkSession,
    data_dir: str,
    customer_name: str = "CROSS DOCK - TRANSIT",
    start: dt.date = dt.date(2024, 12, 29),
    end: dt.date = dt.date(2025, 1, 4),
    cfg: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One customer's detail rows within an inclusive date range; only those days' facts are scanned."""
    t = _t(spark, data_dir)
    days = days_between(t.dim_time, start, end + dt.timedelta(days=1))
    detail = sales.sales_detail(t, cfg, fact=t.fact_sales.filter(days.fact_filter()))
    return sales.customer_drilldown(detail, customer_name, start, end)


# ------------------------------------------------------------------ timecards


def timecard_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectioned timecard exports as rows of job title, date, hours and pay."""
    return timecards.timecard_cleaning(_t(spark, data_dir).timecard_lines)


def timecard_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-looking timecard lines that fail to parse, with the reason."""
    return timecards.timecard_rejected_lines(_t(spark, data_dir).timecard_lines)


def timecard_weekly_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hours and pay per site from cleaned timecard exports."""
    return timecards.timecard_weekly_labor(timecard_cleaning(spark, data_dir))


def labor_range_totals(
    spark: SparkSession,
    data_dir: str,
    site: str = "LX",
    start: dt.date = dt.date(2025, 8, 3),
    end: dt.date = dt.date(2025, 8, 9),
) -> DataFrame:
    """Total timecard hours and pay of one site over an inclusive date range."""
    lines = timecards.site_lines(_t(spark, data_dir).timecard_lines, site)
    return timecards.labor_range_totals(timecards.timecard_cleaning(lines), site, start, end)


def payroll_vs_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly payroll against timecard totals per site, with the gaps."""
    return audits.payroll_vs_timecards(payroll_history_load(spark, data_dir), timecard_weekly_labor(spark, data_dir))


def job_title_cost(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each site's labor cost per case split by job title and fiscal period."""
    return productivity.job_title_cost(_t(spark, data_dir), cfg)


def volume_adjusted_hours(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labor hours that each site's weekly work should have taken, to tell slow weeks from heavy ones."""
    return productivity.volume_adjusted_hours(_t(spark, data_dir), cfg)


# ------------------------------------------------------------------ runs over time


def final_cases_estimate(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each week's cases once its late sales rows are in, and the cost per case then."""
    return estimates.final_cases_estimate(_t(spark, data_dir), cfg)


def ytd_cost_completed(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-to-date labor cost per case with missing payroll estimated."""
    return estimates.ytd_cost_completed(_t(spark, data_dir), cfg)


def next_year_goal_file(
    spark: SparkSession, data_dir: str, acc_year: int = 2025, cfg: ReportConfig = DEFAULT_CONFIG, out_dir: str | None = None
) -> DataFrame:
    """Goals for the year after ``acc_year`` from its actual costs, also written as a goal file.

    ``out_dir`` is a folder that doesn't exist yet; it gets one JSON file that the goal loader reads.
    """
    t = _t(spark, data_dir)
    goals = materialize(goal_file.next_year_goals(weekly_kpis.weekly_labor_kpis(t, cfg), t.fiscal_days, cfg, acc_year), "next_year_goals")
    goal_file.write_goal_file(goals, out_dir or new_work_dir(spark, "goal_file"))
    return goals


def kpi_revision_history(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG, first_run: dt.date = FIRST_RUN) -> DataFrame:
    """What every past weekly run would have reported, to show how figures settle."""
    return revisions.kpi_revision_history(_t(spark, data_dir), cfg, first_run)


def labor_need_forecast(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each site's cases and labor hours for the next four weeks, with a backtest over 26."""
    return forecast.labor_need_forecast(materialize(weekly_kpis.weekly_labor_kpis(_t(spark, data_dir), cfg), "weekly-kpis"), cfg)
