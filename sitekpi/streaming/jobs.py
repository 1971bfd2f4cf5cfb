"""Streaming jobs: weekly site sales, the payroll table and weekly timecard totals kept
current as facts, payroll files and timecard exports arrive.

Each job reads a folder of arriving Parquet files as a stream and processes every
micro-batch with the batch operators of the library (the same filters, joins and
sums as the batch jobs), then merges the batch into the keyed result table (see
:mod:`sitekpi.streaming.snapshots`). There is no watermark: facts that arrive weeks
late still update their week, and the state is the result table itself, one row per
key. ``run_available`` processes everything that has arrived and stops, which is how
a scheduled job runs; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitekpi.config import ReportConfig
from sitekpi.operators.sales import SALES_SUM, weekly_sales_extract
from sitekpi.sources.inbox import PAYROLL_COLUMNS, payroll_rows
from sitekpi.sources.tables import Tables
from sitekpi.sources.timecards import timecard_cleaning, with_site
from sitekpi.functions.dates import week_start
from sitekpi.streaming.snapshots import latest_snapshot, previous_snapshot, write_snapshot

WEEKLY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("sales", T.DecimalType(28, 4)),
        T.StructField("cases", T.DecimalType(28, 4)),
    ]
)

PAYROLL_STATE_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("raw_labor_cost", T.DecimalType(18, 4)),
        T.StructField("raw_labor_hours", T.DecimalType(18, 4)),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

TIMECARD_STATE_SCHEMA = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("total_hours", T.DecimalType(28, 4)),
        T.StructField("total_pay", T.DecimalType(28, 4)),
        T.StructField("lines", T.LongType()),
        T.StructField("titles", T.ArrayType(T.StringType())),
    ]
)

KEYS = ["week_start", "warehouse"]


def _add(old: str, new: str):
    """Sum of two partial sums where NULL means 'no value yet'."""
    o, n = F.col(old), F.col(new)
    return F.when(o.isNull(), n).when(n.isNull(), o).otherwise(o + n)


def _run(stream: DataFrame, handler, checkpoint: str, max_files: int | None = None, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _file_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(landing)


# ------------------------------------------------------------------ weekly sales


def merge_weekly_sales(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a batch's weekly site sums to the stored ones (new keys inserted)."""
    o = old.select(*KEYS, F.col("sales").alias("o_s"), F.col("cases").alias("o_c"))
    d = delta.select(*KEYS, F.col("sales").alias("d_s"), F.col("cases").alias("d_c"))
    j = o.join(d, KEYS, "full")
    return j.select(*KEYS, _add("o_s", "d_s").cast(SALES_SUM).alias("sales"), _add("o_c", "d_c").cast(SALES_SUM).alias("cases"))


def weekly_sales_stream(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    result: str,
    checkpoint: str,
    cfg: ReportConfig,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Keep weekly site sales current from fact files arriving in ``landing``.

    Each batch is reduced with the batch extract (window, sites, customer filter,
    per-customer pre-aggregation), so a batch costs what its rows cost, and the sums
    are added to the stored weeks; late facts update old weeks.
    """
    t = Tables(spark, data_dir)
    fact_schema = t.fact_sales.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = weekly_sales_extract(t, cfg, fact=batch)
        old = previous_snapshot(spark, result, batch_id, WEEKLY_SALES_SCHEMA)
        write_snapshot(merge_weekly_sales(old, delta), result, batch_id)

    return _run(_file_stream(spark, landing, fact_schema, max_files), handle, checkpoint, max_files, available_now)


def weekly_sales_result(spark: SparkSession, result: str) -> DataFrame:
    return latest_snapshot(spark, result, WEEKLY_SALES_SCHEMA)


# ------------------------------------------------------------------ payroll inbox


def merge_payroll(old: DataFrame, rows: DataFrame) -> DataFrame:
    """Per (week, site) keep the row that comes last in (received_at, path, position)."""
    both = old.unionByName(rows.select(*PAYROLL_STATE_SCHEMA.fieldNames()))
    order = F.struct("received_at", "path", "position")
    agg = both.groupBy(*KEYS).agg(
        F.max_by(F.struct("raw_labor_cost", "raw_labor_hours", "received_at", "path", "position"), order).alias("v")
    )
    return agg.select(*KEYS, "v.raw_labor_cost", "v.raw_labor_hours", "v.received_at", "v.path", "v.position")


def payroll_inbox_stream(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    inbox_schema: T.StructType,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Keep the payroll table current from inbox rows arriving in ``landing``.

    Payroll files of each batch are parsed strictly (a file that does not parse stops
    the stream) and merged by (week, site): a stored row is replaced only by a row
    that comes later in (received_at, path, position), so arrival order, batch sizes
    and replays do not change the result.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = payroll_rows(batch, strict=True).select(*PAYROLL_COLUMNS)
        old = previous_snapshot(spark, result, batch_id, PAYROLL_STATE_SCHEMA)
        write_snapshot(merge_payroll(old, rows), result, batch_id)

    return _run(_file_stream(spark, landing, inbox_schema, max_files), handle, checkpoint, max_files, available_now)


def payroll_result(spark: SparkSession, result: str) -> DataFrame:
    return latest_snapshot(spark, result, PAYROLL_STATE_SCHEMA).select(*KEYS, "raw_labor_cost", "raw_labor_hours")


# ------------------------------------------------------------------ timecards


def merge_timecards(old: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Add a batch's cleaned timecard rows to the stored weekly totals per site.

    Distinct job titles are not additive, so the state keeps each key's title set
    (bounded by the number of job titles) and unions it.
    """
    rows = with_site(cleaned).withColumn("week_start", week_start(F.col("date")))
    delta = rows.groupBy(*KEYS).agg(
        F.sum("total_hours").alias("d_h"),
        F.sum("pay_rate_amount").alias("d_p"),
        F.count(F.lit(1)).alias("d_n"),
        F.collect_set("job_title").alias("d_t"),
    )
    o = old.select(
        *KEYS, F.col("total_hours").alias("o_h"), F.col("total_pay").alias("o_p"), F.col("lines").alias("o_n"), F.col("titles").alias("o_t")
    )
    j = o.join(delta, KEYS, "full")
    return j.select(
        *KEYS,
        _add("o_h", "d_h").cast("decimal(28,4)").alias("total_hours"),
        _add("o_p", "d_p").cast("decimal(28,4)").alias("total_pay"),
        (F.coalesce(F.col("o_n"), F.lit(0)) + F.coalesce(F.col("d_n"), F.lit(0))).cast("bigint").alias("lines"),
        F.array_sort(
            F.array_union(F.coalesce(F.col("o_t"), F.array().cast("array<string>")), F.coalesce(F.col("d_t"), F.array().cast("array<string>")))
        ).alias("titles"),
    )


def timecard_inbox_stream(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    lines_schema: T.StructType,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Keep weekly timecard totals per site current from export lines arriving in ``landing``.

    All lines of one export arrive in the same batch, so each batch is cleaned with
    the batch cleaner (titles never cross files) and added to the stored weeks.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = timecard_cleaning(batch)
        old = previous_snapshot(spark, result, batch_id, TIMECARD_STATE_SCHEMA)
        write_snapshot(merge_timecards(old, cleaned), result, batch_id)

    return _run(_file_stream(spark, landing, lines_schema, max_files), handle, checkpoint, max_files, available_now)


def timecard_result(spark: SparkSession, result: str) -> DataFrame:
    return latest_snapshot(spark, result, TIMECARD_STATE_SCHEMA).select(
        *KEYS, "total_hours", "total_pay", "lines", F.size("titles").cast("bigint").alias("job_titles")
    )
