"""Timecard exports: sectioned CSV lines turned into (job title, date, hours, pay) rows.

Each export file is a report title line, then sections: a job-title line, a header
line, data lines and a subtotal line. Lines arrive as rows (path, line_no, c0..c3).
Each data line takes the title of the last title line above it in the same file.
Title lines are few (one per section), so they are turned into line-number
intervals per file and written as a small table, which Spark broadcasts by its size:
no shuffle of the lines, and one very large export is still read and matched by many
tasks. Titles never cross files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitekpi.functions.dates import iso_date_or_null, week_start
from sitekpi.functions.numeric import NUMBER_PATTERN
from sitekpi.session import materialize

# Column titles of the header line repeated in every section.
HEADER_LINE = ("Counter Date", "Total Hours", "Pay Rate Amount")

# The site is the folder after this prefix in the export path.
SITE_FROM_PATH = r"^timecards/([^/]+)/"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def timecard_date(c: Column) -> Column:
    """M/D/YYYY or yyyy-mm-dd text (trimmed) as a date; NULL otherwise."""
    t = _strip(c)
    us = F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "M/d/yyyy"))
    return F.coalesce(us, iso_date_or_null(t))


def _number(c: Column, dtype: str = "decimal(18,4)") -> Column:
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast(dtype))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Lines with their kind (title, header, data, other), parsed fields and current title."""
    c1, c2, c3 = F.col("c1"), F.col("c2"), F.col("c3")
    is_header = (c1 == HEADER_LINE[0]) & (c2 == HEADER_LINE[1]) & (c3 == HEADER_LINE[2])
    kind = (
        F.when(F.col("line_no") == 1, F.lit("report_title"))
        .when(is_header, F.lit("header"))
        .when(c1.isNotNull() & c2.isNull() & c3.isNull(), F.lit("title"))
        .when(c1.isNotNull() & c2.isNotNull() & c3.isNotNull(), F.lit("data"))
        .otherwise(F.lit("other"))
    )
    k = lines.select("path", "line_no", "c1", "c2", "c3", kind.alias("kind"))
    titles = materialize(title_intervals(k), "timecard_titles")
    titled = k.join(titles, title_match(), "left").drop("t_path", "t_start", "t_end")
    return titled.withColumns(
        {
            "date": timecard_date(c1),
            "total_hours": _number(c2),
            "pay_rate_amount": _number(F.regexp_replace(c3, ",", "")),
        }
    )


def title_intervals(kinds: DataFrame) -> DataFrame:
    """Per file, each title line's span: from its line up to the next title line.

    Only title lines are windowed (a handful per file), ordered by line number within
    their file.
    """
    titles = kinds.filter(F.col("kind") == "title").select(
        F.col("path").alias("t_path"), F.col("line_no").alias("t_start"), _strip(F.col("c1")).alias("job_title")
    )
    nxt = F.lead("t_start").over(Window.partitionBy("t_path").orderBy("t_start"))
    return titles.withColumn("t_end", F.coalesce(nxt, F.lit(2**31 - 1)))


def title_match():
    return (
        (F.col("path") == F.col("t_path"))
        & (F.col("line_no") > F.col("t_start"))
        & (F.col("line_no") < F.col("t_end"))
    )


def timecard_cleaning(lines: DataFrame) -> DataFrame:
    """Data lines whose date, hours and pay all parse, with their section title."""
    c = classified_lines(lines)
    kept = c.filter(
        (F.col("kind") == "data")
        & F.col("date").isNotNull()
        & F.col("total_hours").isNotNull()
        & F.col("pay_rate_amount").isNotNull()
    )
    return kept.select("path", "line_no", "job_title", "date", "total_hours", "pay_rate_amount")


def timecard_rejected_lines(lines: DataFrame) -> DataFrame:
    """Data-looking lines that fail to parse, with the first failing check as reason."""
    c = classified_lines(lines)
    reason = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("total_hours").isNull(), F.lit("bad_hours"))
        .when(F.col("pay_rate_amount").isNull(), F.lit("bad_pay"))
    )
    return (
        c.filter(F.col("kind") == "data")
        .select("path", "line_no", "c1", "c2", "c3", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def site_lines(lines: DataFrame, site: str) -> DataFrame:
    """Lines of one site's exports; the path prefix is pushed into the scan."""
    return lines.filter(F.col("path").startswith(f"timecards/{site}/"))


def with_site(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("warehouse", F.regexp_extract(F.col("path"), SITE_FROM_PATH, 1))


def timecard_weekly_labor(cleaned: DataFrame) -> DataFrame:
    """Weekly hours, pay, line count and distinct job titles per site."""
    rows = with_site(cleaned).withColumn("week_start", week_start(F.col("date")))
    return rows.groupBy("week_start", "warehouse").agg(
        F.sum("total_hours").cast("decimal(28,4)").alias("total_hours"),
        F.sum("pay_rate_amount").cast("decimal(28,4)").alias("total_pay"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.countDistinct("job_title").cast("bigint").alias("job_titles"),
    )


def labor_range_totals(cleaned: DataFrame, site: str, start: dt.date, end: dt.date) -> DataFrame:
    """Total hours and pay of one site over an inclusive date range (0 when empty)."""
    rows = with_site(cleaned).filter(
        (F.col("warehouse") == site) & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return rows.agg(
        F.coalesce(F.sum("total_hours"), F.lit(0)).cast("decimal(28,4)").alias("total_hours"),
        F.coalesce(F.sum("pay_rate_amount"), F.lit(0)).cast("decimal(28,4)").alias("total_pay"),
    ).select(
        F.lit(site).alias("warehouse"),
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        "total_hours",
        "total_pay",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUM = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

TIMECARD_SQL_CTES = rf"""
tc_kind AS (
  SELECT path, line_no, c1, c2, c3,
         CASE WHEN line_no = 1 THEN 'report_title'
              WHEN c1 = 'Counter Date' AND c2 = 'Total Hours' AND c3 = 'Pay Rate Amount' THEN 'header'
              WHEN c1 IS NOT NULL AND c2 IS NULL AND c3 IS NULL THEN 'title'
              WHEN c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL THEN 'data'
              ELSE 'other' END AS kind,
         regexp_replace(c1, '^\s+|\s+$', '', 'g') AS c1s
  FROM timecard_lines),
tc_parsed AS (
  SELECT *,
         last_value(CASE WHEN kind = 'title' THEN c1s END IGNORE NULLS)
           OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS job_title,
         COALESCE(CASE WHEN regexp_full_match(c1s, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN CAST(TRY_STRPTIME(c1s, '%m/%d/%Y') AS DATE) END,
                  CASE WHEN regexp_full_match(c1s, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST(c1s AS DATE) END) AS date,
         CASE WHEN regexp_full_match(c2, '{_NUM}') THEN TRY_CAST(trim(c2) AS DECIMAL(18,4)) END AS total_hours,
         CASE WHEN regexp_full_match(replace(c3, ',', ''), '{_NUM}')
              THEN TRY_CAST(trim(replace(c3, ',', '')) AS DECIMAL(18,4)) END AS pay_rate_amount
  FROM tc_kind),
tc_clean AS (
  SELECT path, line_no, job_title, date, total_hours, pay_rate_amount,
         regexp_extract(path, '^timecards/([^/]+)/', 1) AS warehouse
  FROM tc_parsed
  WHERE kind = 'data' AND date IS NOT NULL AND total_hours IS NOT NULL AND pay_rate_amount IS NOT NULL),
tc_weekly AS (
  SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, warehouse,
         CAST(SUM(total_hours) AS DECIMAL(28,4)) AS total_hours, CAST(SUM(pay_rate_amount) AS DECIMAL(28,4)) AS total_pay,
         CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT job_title) AS BIGINT) AS job_titles
  FROM tc_clean GROUP BY 1, 2)
"""

TIMECARD_CLEANING_SQL = "WITH " + TIMECARD_SQL_CTES + """
SELECT path, line_no, job_title, date, total_hours, pay_rate_amount FROM tc_clean"""

TIMECARD_REJECTED_LINES_SQL = "WITH " + TIMECARD_SQL_CTES + """
SELECT path, line_no, c1, c2, c3,
       CASE WHEN date IS NULL THEN 'bad_date' WHEN total_hours IS NULL THEN 'bad_hours' ELSE 'bad_pay' END AS reason
FROM tc_parsed
WHERE kind = 'data' AND (date IS NULL OR total_hours IS NULL OR pay_rate_amount IS NULL)"""

TIMECARD_WEEKLY_LABOR_SQL = "WITH " + TIMECARD_SQL_CTES + " SELECT * FROM tc_weekly"

LABOR_RANGE_TOTALS_SQL = "WITH " + TIMECARD_SQL_CTES + """
SELECT 'LX' AS warehouse, DATE '2025-08-03' AS start_date, DATE '2025-08-09' AS end_date,
       CAST(COALESCE(SUM(total_hours), 0) AS DECIMAL(28,4)) AS total_hours,
       CAST(COALESCE(SUM(pay_rate_amount), 0) AS DECIMAL(28,4)) AS total_pay
FROM tc_clean WHERE warehouse = 'LX' AND date BETWEEN DATE '2025-08-03' AND DATE '2025-08-09'"""
