"""File sources and sinks: header CSV, sniffed delimiters, KPI table files, report parts, JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitekpi.functions.dates import iso_date_or_null
from sitekpi.operators.report import require_columns

CANDIDATE_SEPARATORS = (",", "\t")


def write_csv(df: DataFrame, path: str, encoding: str | None = None) -> None:
    """Overwrite ``path`` with a header CSV of ``df`` (the previous output is replaced).

    Values are written as they are (no trimming of blanks); NULLs and empty strings
    are both written as empty fields, so both read back as NULL.
    """
    w = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
    )
    if encoding:
        w = w.option("encoding", encoding)
    w.csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    encoding: str | None = None,
    sep: str = ",",
    date_format: str = "yyyy-MM-dd",
    multiline: bool = False,
) -> DataFrame:
    """Read a header CSV with an explicit schema (no inference); empty fields are NULL.

    Encodings must use Java names, e.g. ``ISO-8859-1`` for Latin-1. ``multiline``
    allows quoted values spanning lines (each file is then read by one task).
    """
    r = spark.read.schema(schema).option("header", True).option("sep", sep).option("dateFormat", date_format)
    r = r.option("mode", "FAILFAST").option("multiLine", multiline)
    if encoding:
        r = r.option("encoding", encoding)
    return r.csv(path)


def sniff_separator(spark: SparkSession, path: str, expected: list[str]) -> str:
    """The separator (comma or tab) that splits the header line into ``expected`` names.

    Only the first line of the first file is read.
    """
    header = spark.read.text(path).limit(1).first()
    if header is None:
        raise ValueError(f"{path}: empty file, no header line")
    line = header[0]
    for sep in CANDIDATE_SEPARATORS:
        if [c.strip() for c in line.split(sep)] == list(expected):
            return sep
    raise ValueError(f"{path}: header {line!r} does not split into {expected} on comma or tab")


def read_csv_sniffed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a delimited file whose separator is found from its header line."""
    sep = sniff_separator(spark, path, schema.fieldNames())
    return read_csv(spark, path, schema, sep=sep)


KPI_KEY_COLUMNS = ("acc_year", "week_start", "warehouse")


def kpi_table_source(spark: SparkSession, path: str) -> DataFrame:
    """Load a written weekly KPI CSV: check key columns, trim sites, drop rows with blank keys.

    The header decides the columns; a missing key column fails the load. A week that
    is not a yyyy-mm-dd date becomes NULL; rows with an empty site or NULL week are
    dropped. acc_year is an integer, every other column a double.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    require_columns(raw, KPI_KEY_COLUMNS, f"KPI table {path}")
    cols = []
    for c in raw.columns:
        if c == "acc_year":
            cols.append(F.trim(F.col(c)).try_cast("int").alias(c))
        elif c == "week_start":
            cols.append(iso_date_or_null(F.col(c)).alias(c))
        elif c == "warehouse":
            cols.append(F.regexp_replace(F.col(c), r"^\s+|\s+$", "").alias(c))
        else:
            cols.append(F.trim(F.col(c)).try_cast("double").alias(c))
    typed = raw.select(*cols)
    return typed.filter(
        F.col("week_start").isNotNull() & F.col("warehouse").isNotNull() & (F.col("warehouse") != "")
    )


REPORT_PART_KEYS = ("acc_year", "warehouse")


def write_report_parts(report: DataFrame, path: str, keys=REPORT_PART_KEYS, fmt: str = "parquet") -> None:
    """Write the report as one folder per (year, site), weeks ascending, the YTD row last.

    Rows are hash-partitioned by the part keys so each part is written by one task,
    and sorted within that task; earlier output at ``path`` is replaced.
    """
    (
        report.repartition(*keys)
        .sortWithinPartitions(*keys, *([F.col("week_start").asc_nulls_last()] if "week_start" in report.columns else []))
        .write.mode("overwrite")
        .partitionBy(*keys)
        .format(fmt)
        .option("header", True)
        .save(path)
    )


def read_report_parts(spark: SparkSession, path: str, fmt: str = "parquet", **part_filter) -> DataFrame:
    """Read written report parts back; keys come from the folder names (partition pruning)."""
    df = spark.read.format(fmt).option("header", True).load(path)
    for k, v in part_filter.items():
        if v is not None:
            df = df.filter(F.col(k) == F.lit(v))
    return df


def report_part_counts(spark: SparkSession, path: str, keys=REPORT_PART_KEYS) -> DataFrame:
    """Rows per written part, read back from the folders."""
    return read_report_parts(spark, path).groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table or a query result over JDBC.

    A ``query`` runs in the source database (so aggregation and joins across the
    databases one server links happen there); a ``table`` with a numeric
    ``partition_column`` and bounds is read by ``num_partitions`` parallel range
    queries.
    """
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if query is not None:
        return r.option("query", query).load()
    r = r.option("dbtable", table)
    if partition_column:
        r = (
            r.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return r.load()
