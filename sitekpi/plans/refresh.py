"""The weekly run: extracts, KPI table and yearly report for one as-of date.

Every run writes into its own fresh folder below the output root, each stage reading
the previous stage's files back from that folder. Only when all stages succeed is
the run published, by adding a marker to the root's list of finished runs; readers take
the newest. A run that stops part-way is never published, so readers never see
partial or stale outputs, and rerunning simply produces a new complete run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitekpi.config import ReportConfig
from sitekpi.operators.calendar import fiscal_calendar_extract
from sitekpi.operators.kpis import WEEKLY_KPI_COLUMNS
from sitekpi.operators.sales import weekly_sales_extract
from sitekpi.plans.annual_report import annual_goal_report
from sitekpi.plans.weekly_kpis import transfer_table, weekly_labor_kpis
from sitekpi.sources.files import read_csv, read_report_parts, write_csv, write_report_parts
from sitekpi.sources.tables import Tables

KPI_SCHEMA = T.StructType(
    [
        T.StructField("acc_year", T.IntegerType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("warehouse", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in WEEKLY_KPI_COLUMNS[3:]],
    ]
)

SALES_SCHEMA = "week_start date, warehouse string, sales decimal(28,4), cases decimal(28,4)"

FINISHED = "_finished"


def run_weekly_refresh(spark: SparkSession, data_dir: str, out_root: str, cfg: ReportConfig) -> str:
    """Run all stages for ``cfg.as_of`` into a new run folder and publish it; returns the folder."""
    t = Tables(spark, data_dir)
    run = f"{out_root.rstrip('/')}/run={cfg.as_of.isoformat()}-{uuid.uuid4().hex[:12]}"

    write_csv(weekly_sales_extract(t, cfg).orderBy("week_start", "warehouse"), f"{run}/weekly_sales")
    write_csv(fiscal_calendar_extract(t.fiscal_days).orderBy("week_start"), f"{run}/fiscal_calendar")
    write_csv(transfer_table(t, cfg).orderBy("week_start"), f"{run}/weekly_transfers")

    sales = read_csv(spark, f"{run}/weekly_sales", SALES_SCHEMA)
    write_csv(weekly_labor_kpis(t, cfg, sales=sales), f"{run}/weekly_kpis")
    kpis = read_csv(spark, f"{run}/weekly_kpis", KPI_SCHEMA)
    write_report_parts(annual_goal_report(kpis, t, cfg, ordered=False), f"{run}/report")

    publish(spark, out_root, run)
    return run


def publish(spark: SparkSession, out_root: str, run: str) -> None:
    """Mark ``run`` as finished. Earlier markers stay, so a stop at any point leaves a published run."""
    marker = spark.createDataFrame([(run, time.time_ns())], "run string, finished_at long")
    marker.coalesce(1).write.mode("append").json(f"{out_root.rstrip('/')}/{FINISHED}")


def latest_run(spark: SparkSession, out_root: str) -> str | None:
    """The folder of the last run published below ``out_root``, or None."""
    try:
        markers = spark.read.schema("run string, finished_at long").json(f"{out_root.rstrip('/')}/{FINISHED}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return markers.agg(F.max_by("run", "finished_at")).first()[0]


def published_report(spark: SparkSession, out_root: str) -> DataFrame:
    """The yearly report rows of the last published run."""
    return read_report_parts(spark, f"{latest_run(spark, out_root)}/report").select(
        "acc_year", "warehouse", "row_type", F.col("week_start").cast("date").alias("week_start"),
        *[c for c in ("raw_labor_cost_per_case", "raw_labor_cost_per_case_goal", "raw_labor_cost_per_case_status")],
    )
