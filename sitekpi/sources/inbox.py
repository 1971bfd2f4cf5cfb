"""Payroll and goal files from the inbox table (path, received_at, length, content).

Three payroll layouts are read: nested JSON objects (week -> site -> metrics), JSON
record lists with varying field names, and pasted free text. Goal files are nested
JSON objects (period label -> site -> metrics). Each file is one row of the inbox
table, so parsing is a per-row projection (JSON and regex functions in the JVM); only
the cross-file "latest restatement wins" step shuffles, by (week, site).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitekpi.functions.dates import iso_date_or_null
from sitekpi.functions.numeric import lenient_decimal, lenient_double, strict_decimal
from sitekpi.functions.text import normalize_site
from sitekpi.session import materialize

PAYROLL_PREFIX = "payroll/"
GOALS_PREFIX = "goals/"

NESTED_SCHEMA = "map<string,map<string,map<string,string>>>"
RECORDS_SCHEMA = "array<map<string,string>>"

# Field-name aliases of payroll record lists, in order of preference.
WEEK_ALIASES = ("week_start", "week", "weekdate")
SITE_ALIASES = ("warehouse", "site", "wh")
COST_ALIASES = ("raw_labor_cost", "labor_cost")
HOURS_ALIASES = ("raw_labor_hours", "labor_hours")

# Goal metric names as written in goal files, and the output column of each.
GOAL_METRICS = {
    "raw_labor_cost/case_goal": "raw_labor_cost_per_case_goal",
    "labor_cost_with_pto/case_goal": "labor_cost_with_pto_per_case_goal",
    "loaded_labor_cost/case_goal": "loaded_labor_cost_per_case_goal",
}

# A free-text block starts at each ISO date standing as a word and runs to the next.
TEXT_DATE_BLOCK = r"\b(\d{4}-\d{2}-\d{2})\b(.*?)(?=\b\d{4}-\d{2}-\d{2}\b|$)"

PAYROLL_COLUMNS = ["path", "received_at", "position", "week_start", "warehouse", "raw_labor_cost", "raw_labor_hours"]


def _text(content: Column) -> Column:
    return F.decode(content, "UTF-8")


def _first_char(txt: Column) -> Column:
    return F.substring(F.regexp_replace(txt, r"^\s+", ""), 1, 1)


def dict_entries_sql(m: str, tag: str) -> str:
    """SQL for the entries of a JSON-decoded map with dictionary semantics for repeated keys.

    ``from_json`` keeps every occurrence of a repeated key. A JSON object read as a
    dictionary keeps one entry per key, at the key's first position and with its
    last value; this returns exactly those entries, in order, as
    ``array<struct<key, value>>``. Entries are sorted by key, so that the first and last
    occurrence of each are found next to each other, in one pass. ``tag`` keeps lambda
    names apart when nested; arrays are bound to such names so that they are made once.
    """
    e, s = f"e{tag}", f"s{tag}"
    by_key = f"array_sort(transform({e}, (x{tag}, i{tag}) -> named_struct('key', x{tag}.key, 'at', i{tag})))"
    ends = [f"transform(filter({s}, (x{tag}, i{tag}) -> NOT (get({s}, i{tag} {step}).key <=> x{tag}.key)), x{tag} -> x{tag}.at)" for step in ("- 1", "+ 1")]
    places = f"array_sort(zip_with({ends[0]}, {ends[1]}, (f{tag}, l{tag}) -> named_struct('first', f{tag}, 'last', l{tag})))"
    found = f"transform({places}, p{tag} -> named_struct('key', {e}[p{tag}.first].key, 'value', {e}[p{tag}.last].value))"
    return f"transform(array(map_entries({m})), {e} -> transform(array({by_key}), {s} -> {found})[0])[0]"


def object_sql(text: str) -> str:
    """SQL for the members of a JSON object given as text, each value as text again; NULL for anything else."""
    return f"CASE WHEN {text} RLIKE '^\\\\s*[{{]' THEN from_json({text}, 'map<string,string>') END"


def dict_get_sql(m: str, key: str, tag: str) -> str:
    """SQL for the value of ``key`` in a decoded JSON object; the last one if it repeats."""
    return f"try_element_at(filter(map_entries({m}), g{tag} -> g{tag}.key = '{key}'), -1).value"


def _first_present_sql(m: str, aliases) -> str:
    return "coalesce(" + ", ".join(dict_get_sql(m, a, str(i)) for i, a in enumerate(aliases)) + ")"


def _week(txt: Column, strict: bool, what: str = "payroll week") -> Column:
    d = iso_date_or_null(txt)
    if not strict:
        return d
    return F.when(d.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {what}: "), F.coalesce(txt, F.lit("NULL"))))).otherwise(d)


def _number(txt: Column, strict: bool, what: str) -> Column:
    return strict_decimal(txt, what) if strict else lenient_decimal(txt)


def payroll_files(inbox: DataFrame) -> DataFrame:
    """Inbox rows under ``payroll/`` with their text and layout.

    ``format`` is ``nested`` for a JSON object, ``records`` for a JSON array and
    ``text`` otherwise, told by the first non-blank character (a cheap test that can
    be pushed into filters; the JSON itself is decoded once, by the parser of that
    layout).
    """
    files = inbox.filter(F.col("path").startswith(PAYROLL_PREFIX)).select(
        "path", "received_at", _text(F.col("content")).alias("text")
    )
    first = _first_char(F.col("text"))
    fmt = F.when(first == "{", F.lit("nested")).when(first == "[", F.lit("records")).otherwise(F.lit("text"))
    return files.withColumn("format", fmt)


def _decoded(files: DataFrame, layout: str, schema: str, strict: bool) -> DataFrame:
    """Files of one layout with their JSON decoded as ``doc``.

    An undecodable file stops the job when ``strict``; otherwise it keeps a NULL
    ``doc`` and yields no rows. The failure test names the layout itself, because the
    optimizer may evaluate copies of it below the layout filter.
    """
    mine = F.col("format") == layout
    out = files.filter(mine).select("path", "received_at", "format", F.from_json(F.col("text"), schema).alias("doc"))
    if strict:
        bad = F.concat(F.lit("payroll file does not parse: "), F.col("path"))
        out = out.withColumn("doc", F.when(mine & F.col("doc").isNull(), F.raise_error(bad)).otherwise(F.col("doc")))
    return out


def payroll_nested_json(inbox: DataFrame, strict: bool = True) -> DataFrame:
    """One row per (path, week, site) of nested payroll objects.

    A null week gives no rows, a repeated key keeps its last value, sites are trimmed
    and upper-cased (TOTAL stays), metrics are cast to decimal; a bad number or week
    key stops the job when ``strict``. ``position`` orders rows within the file.
    """
    files = _decoded(payroll_files(inbox), "nested", NESTED_SCHEMA, strict)
    empty = "cast(array() as array<struct<key:string,value:map<string,string>>>)"
    rows = F.expr(
        f"""flatten(transform({dict_entries_sql('doc', 'w')}, w ->
              transform(coalesce({dict_entries_sql('w.value', 's')}, {empty}), s ->
                named_struct('week_key', w.key, 'site_key', s.key,
                             'cost', {dict_get_sql('s.value', 'raw_labor_cost', 'c')},
                             'hours', {dict_get_sql('s.value', 'raw_labor_hours', 'h')}))))"""
    )
    exploded = files.select("path", "received_at", F.posexplode(rows).alias("position", "r"))
    parsed = exploded.select(
        "path",
        "received_at",
        "position",
        _week(F.col("r.week_key"), strict).alias("week_start"),
        normalize_site(F.col("r.site_key")).alias("warehouse"),
        _number(F.col("r.cost"), strict, "raw_labor_cost").alias("raw_labor_cost"),
        _number(F.col("r.hours"), strict, "raw_labor_hours").alias("raw_labor_hours"),
    )
    # Sites that differ only in case or blanks collapse to one row: the later one wins.
    latest = parsed.groupBy("path", "received_at", "week_start", "warehouse").agg(
        F.max_by(F.struct("raw_labor_cost", "raw_labor_hours"), F.col("position")).alias("v"),
        F.max("position").alias("position"),
    )
    return latest.select(
        "path",
        "received_at",
        F.col("position").cast("int"),
        "week_start",
        "warehouse",
        "v.raw_labor_cost",
        "v.raw_labor_hours",
    )


def payroll_record_json(inbox: DataFrame, strict: bool = True) -> DataFrame:
    """One row per record of payroll record lists, field aliases resolved.

    Week from week_start, week or weekdate; site from warehouse, site or wh; cost from
    raw_labor_cost or labor_cost; hours from raw_labor_hours or labor_hours, taking
    the first present. ``position`` is the 0-based index in the array.
    """
    files = _decoded(payroll_files(inbox), "records", RECORDS_SCHEMA, strict)
    exploded = files.select("path", "received_at", F.posexplode("doc").alias("position", "rec"))
    fields = exploded.select(
        "path",
        "received_at",
        F.col("position").cast("int").alias("position"),
        *[
            F.expr(_first_present_sql("rec", aliases)).alias(name)
            for name, aliases in (
                ("week_txt", WEEK_ALIASES),
                ("site_txt", SITE_ALIASES),
                ("cost_txt", COST_ALIASES),
                ("hours_txt", HOURS_ALIASES),
            )
        ],
    )
    return fields.select(
        "path",
        "received_at",
        "position",
        _week(F.col("week_txt"), strict).alias("week_start"),
        normalize_site(F.col("site_txt")).alias("warehouse"),
        _number(F.col("cost_txt"), strict, "raw_labor_cost").alias("raw_labor_cost"),
        _number(F.col("hours_txt"), strict, "raw_labor_hours").alias("raw_labor_hours"),
    )


def parse_payroll_text(txt: Column) -> Column:
    """Records of a pasted payroll summary as ``array<struct<week,site,cost,hours>>``.

    White space runs become one blank; each ISO date starts a block; inside a block
    each site code followed by a labelled cost and labelled hours is one record.
    """
    norm = F.regexp_replace(txt, r"\s+", " ")
    dates = F.regexp_extract_all(norm, F.lit(TEXT_DATE_BLOCK), 1)
    bodies = F.regexp_extract_all(norm, F.lit(TEXT_DATE_BLOCK), 2)
    blocks = F.zip_with(dates, bodies, lambda d, b: F.struct(d.alias("week"), b.alias("body")))

    def records(blk):
        words = F.split(blk["body"], " ")

        def record(i):
            # A number ends with its word in the cost; in the hours, what follows it is cut off.
            return F.struct(
                blk["week"].alias("week"),
                F.regexp_extract(F.get(words, i), r"\b([A-Za-z]{2,3})$", 1).alias("site"),
                F.regexp_extract(F.get(words, i + 2), r"^\d*\.?\d+$", 0).alias("cost"),
                F.regexp_extract(F.get(words, i + 4), r"^\d*\.?\d+", 0).alias("hours"),
            )

        labelled = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: (F.lower(F.get(words, i + 1)) == "raw_labor_cost") & (F.lower(F.get(words, i + 3)) == "raw_labor_hours"),
        )
        return F.filter(F.transform(labelled, record), lambda r: (r["site"] != "") & (r["cost"] != "") & (r["hours"] != ""))

    return F.flatten(F.transform(blocks, records))


def payroll_text_dump(inbox: DataFrame, strict: bool = True, require_txt: bool = True) -> DataFrame:
    """One row per site record of pasted payroll text files (``.txt``)."""
    files = payroll_files(inbox).filter(F.col("format") == "text")
    if require_txt:
        files = files.filter(F.col("path").endswith(".txt"))
    exploded = files.select("path", "received_at", F.posexplode(parse_payroll_text(F.col("text"))).alias("position", "r"))
    return exploded.select(
        "path",
        "received_at",
        F.col("position").cast("int"),
        _week(F.col("r.week"), strict).alias("week_start"),
        F.upper(F.col("r.site")).alias("warehouse"),
        _number(F.col("r.cost"), strict, "raw_labor_cost").alias("raw_labor_cost"),
        _number(F.col("r.hours"), strict, "raw_labor_hours").alias("raw_labor_hours"),
    )


def payroll_rows(inbox: DataFrame, strict: bool = True) -> DataFrame:
    """All payroll rows of all files, before any de-duplication across files.

    With ``strict``, a payroll file that is neither a decodable JSON object, a
    decodable JSON array nor a ``.txt`` text stops the job (JSON files are checked by
    their parsers, other files here).
    """
    if strict:
        files = payroll_files(inbox)
        is_bad = (F.col("format") == "text") & ~F.col("path").endswith(".txt")
        bad = files.filter(is_bad)
        guard = bad.select(
            F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("timestamp").alias("received_at"),
            F.lit(None).cast("int").alias("position"),
            F.when(is_bad, F.raise_error(F.concat(F.lit("payroll file does not parse: "), F.col("path"))))
            .cast("date")
            .alias("week_start"),
            F.lit(None).cast("string").alias("warehouse"),
            F.lit(None).cast("decimal(18,4)").alias("raw_labor_cost"),
            F.lit(None).cast("decimal(18,4)").alias("raw_labor_hours"),
        )
    parts = [
        payroll_nested_json(inbox, strict).select(*PAYROLL_COLUMNS),
        payroll_record_json(inbox, strict).select(*PAYROLL_COLUMNS),
        payroll_text_dump(inbox, strict).select(*PAYROLL_COLUMNS),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.unionByName(guard) if strict else out


def latest_by_key(rows: DataFrame, keys, values, order=("received_at", "path", "position")) -> DataFrame:
    """Keep, per key, the values of the row that comes last in ``order``.

    An aggregation (``max_by`` over a struct of the order columns) rather than a
    window: it combines map-side, so a key restated in many files costs no sort.
    """
    agg = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("v")
    )
    return agg.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def payroll_history_load(inbox: DataFrame) -> DataFrame:
    """Weekly payroll per site from every payroll file, later restatements winning.

    Files are ordered by received_at, then path, rows by position in the file. Bad
    numbers, weeks or files stop the job.
    """
    rows = payroll_rows(inbox, strict=True)
    return materialize(latest_by_key(rows, ["week_start", "warehouse"], ["raw_labor_cost", "raw_labor_hours"]))


def payroll_format_routing(inbox: DataFrame) -> DataFrame:
    """Per payroll file: detected format, row count and covered weeks, without failing."""
    # JSON that doesn't decode, such as a file cut off on its way, counts as text.
    decodes = F.get_json_object("text", "$").isNotNull()
    files = payroll_files(inbox).select("path", "received_at", F.when(decodes, F.col("format")).otherwise("text").alias("format"))
    rows = (
        payroll_nested_json(inbox, strict=False)
        .select("path", "week_start")
        .unionByName(payroll_record_json(inbox, strict=False).select("path", "week_start"))
        .unionByName(payroll_text_dump(inbox, strict=False).select("path", "week_start"))
    )
    per_file = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"), F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")
    )
    return files.join(per_file, "path", "left").select(
        "path",
        "received_at",
        "format",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "first_week",
        "last_week",
    )


def payroll_duplicate_keys(rows: DataFrame) -> DataFrame:
    """(week, site) keys occurring more than once among payroll rows; NULL keys never match."""
    keyed = rows.filter(F.col("week_start").isNotNull() & F.col("warehouse").isNotNull())
    dup = keyed.groupBy("week_start", "warehouse").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("path").alias("files")
    )
    return dup.filter(F.col("occurrences") > 1).select(
        "week_start", "warehouse", F.col("occurrences").cast("bigint"), F.col("files").cast("bigint")
    )


# ---------------------------------------------------------------- goals


def goal_documents(inbox: DataFrame) -> DataFrame:
    """Goal files as a map from label to what stands there, as text; doc is NULL for a file that is not a JSON object."""
    files = inbox.filter(F.col("path").startswith(GOALS_PREFIX)).select(
        "path", "received_at", _text(F.col("content")).alias("text")
    )
    return files.select("path", "received_at", F.expr(object_sql("text")).alias("doc"))


def is_year(label: Column) -> Column:
    """Whether a goal label is exactly four digits."""
    return label.rlike(r"^\d{4}\z")


def goal_day(label: Column) -> Column:
    """The day that a goal label gives as yyyy-mm-dd, without blanks around it; else NULL."""
    return F.when(label.rlike(r"^\d{4}-\d{2}-\d{2}\z"), iso_date_or_null(label))


def goal_files(inbox: DataFrame) -> DataFrame:
    """The decoded goal files; one that is not a JSON object stops the job."""
    return goal_documents(inbox).withColumn(
        "doc",
        F.when(
            F.col("path").startswith(GOALS_PREFIX) & F.col("doc").isNull(),
            F.raise_error(F.concat(F.lit("goal file is not a JSON object: "), F.col("path"))),
        ).otherwise(
            F.col("doc")
        ),
    )


def goal_entries(inbox: DataFrame) -> DataFrame:
    """One row per (file, label, site) with position in file and the three goal values.

    Labels and sites that don't hold an object, such as notes, give no rows.
    """
    empty = "cast(array() as array<struct<key:string,value:map<string,string>>>)"
    metrics = ", ".join(f"'{out}', {dict_get_sql('s.value', name, str(i))}" for i, (name, out) in enumerate(GOAL_METRICS.items()))
    sites = f"""filter(transform({dict_entries_sql(object_sql('lab.value'), 's')},
                 o -> named_struct('key', o.key, 'value', {object_sql('o.value')})), o -> o.value IS NOT NULL)"""
    rows = F.expr(
        f"""flatten(transform({dict_entries_sql('doc', 'l')}, lab ->
              transform(coalesce({sites}, {empty}), s ->
                named_struct('label', lab.key, 'site', s.key, {metrics}))))"""
    )
    exploded = goal_files(inbox).select("path", "received_at", F.posexplode(rows).alias("position", "r"))
    label = F.col("r.label")
    day = goal_day(label)
    grain = F.when(is_year(label), F.lit("year")).when(day.isNotNull(), F.lit("period"))
    return exploded.select(
        "path",
        "received_at",
        "position",
        grain.alias("grain"),
        day.alias("week_start"),
        F.when(is_year(label), label.cast("int")).alias("goal_year"),
        normalize_site(F.col("r.site")).alias("warehouse"),
        *[lenient_double(F.col(f"r.{v}")).alias(v) for v in GOAL_METRICS.values()],
    ).filter(F.col("grain").isNotNull())


def goals_json(inbox: DataFrame) -> DataFrame:
    """Dated ('period') and annual ('year') goal rows per site; the last file and position win."""
    rows = goal_entries(inbox).withColumn(
        "label_key", F.coalesce(F.col("week_start").cast("string"), F.col("goal_year").cast("string"))
    )
    latest = latest_by_key(
        rows, ["grain", "label_key", "warehouse"], ["week_start", "goal_year", *GOAL_METRICS.values()]
    )
    return latest.select("grain", "week_start", "goal_year", "warehouse", *GOAL_METRICS.values())


def annual_goal_rows(goals: DataFrame) -> DataFrame:
    """The annual goal rows, kept apart from dated goals."""
    return goals.filter(F.col("grain") == "year").select("goal_year", "warehouse", *GOAL_METRICS.values())


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the inbox parsers over the ``inbox_files`` view. JSON is
# walked with json_each (which keeps repeated keys in order), so the dictionary rule
# for repeated keys is restated here: first position, last value.

PAYROLL_SQL_CTES = r"""
payroll_files AS (
  SELECT path, received_at, decode(content) AS txt,
         CASE substr(regexp_replace(decode(content), '^\s+', ''), 1, 1)
              WHEN '{' THEN 'nested' WHEN '[' THEN 'records' ELSE 'text' END AS fmt
  FROM inbox_files WHERE starts_with(path, 'payroll/')),
nested_weeks AS (
  SELECT f.path, f.received_at, j.key AS k, j.value AS v, j.type AS ty, j.id AS id
  FROM payroll_files f, json_each(f.txt) j WHERE f.fmt = 'nested'),
nested_weeks_d AS (
  SELECT path, received_at, k, MIN(id) AS wpos, arg_max(v, id) AS v, arg_max(ty, id) AS ty
  FROM nested_weeks GROUP BY path, received_at, k),
nested_sites AS (
  SELECT w.path, w.received_at, w.k AS wk, w.wpos, s.key AS k, s.value AS v, s.id AS id
  FROM nested_weeks_d w, json_each(w.v) s WHERE w.ty = 'OBJECT'),
nested_sites_d AS (
  SELECT path, received_at, wk, wpos, k, MIN(id) AS spos, arg_max(v, id) AS v
  FROM nested_sites GROUP BY path, received_at, wk, wpos, k),
nested_metrics AS (
  SELECT s.path, s.received_at, s.wk, s.wpos, s.k, s.spos, m.key AS mk, m.value AS mv, m.id AS mid
  FROM nested_sites_d s LEFT JOIN LATERAL (SELECT * FROM json_each(s.v)) m ON TRUE),
nested_raw AS (
  SELECT path, received_at, wk, k,
         ROW_NUMBER() OVER (PARTITION BY path ORDER BY wpos, spos) - 1 AS position,
         list(json_extract_string(mv, '$') ORDER BY mid) FILTER (WHERE mk = 'raw_labor_cost')[-1] AS cost,
         list(json_extract_string(mv, '$') ORDER BY mid) FILTER (WHERE mk = 'raw_labor_hours')[-1] AS hours
  FROM nested_metrics GROUP BY path, received_at, wk, wpos, k, spos),
nested_rows AS (
  SELECT path, received_at, position, TRY_CAST(trim(wk) AS DATE) AS week_start,
         upper(regexp_replace(k, '^\s+|\s+$', '', 'g')) AS warehouse,
         CAST(cost AS DECIMAL(18,4)) AS raw_labor_cost, CAST(hours AS DECIMAL(18,4)) AS raw_labor_hours
  FROM nested_raw
  QUALIFY ROW_NUMBER() OVER (PARTITION BY path, week_start, warehouse ORDER BY position DESC) = 1),
record_items AS (
  SELECT f.path, f.received_at, CAST(j.key AS INTEGER) AS position, j.value AS rec
  FROM payroll_files f, json_each(f.txt) j WHERE f.fmt = 'records'),
record_fields AS (
  SELECT r.path, r.received_at, r.position, m.key AS mk, json_extract_string(m.value, '$') AS mv, m.id AS mid
  FROM record_items r LEFT JOIN LATERAL (SELECT * FROM json_each(r.rec)) m ON TRUE),
record_last AS (
  SELECT path, received_at, position,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'week_start')[-1] AS f_week_start,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'week')[-1] AS f_week,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'weekdate')[-1] AS f_weekdate,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'warehouse')[-1] AS f_warehouse,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'site')[-1] AS f_site,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'wh')[-1] AS f_wh,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'raw_labor_cost')[-1] AS f_raw_cost,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'labor_cost')[-1] AS f_cost,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'raw_labor_hours')[-1] AS f_raw_hours,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'labor_hours')[-1] AS f_hours
  FROM record_fields GROUP BY path, received_at, position),
record_rows AS (
  SELECT path, received_at, position,
         TRY_CAST(trim(COALESCE(f_week_start, f_week, f_weekdate)) AS DATE) AS week_start,
         upper(regexp_replace(COALESCE(f_warehouse, f_site, f_wh), '^\s+|\s+$', '', 'g')) AS warehouse,
         CAST(COALESCE(f_raw_cost, f_cost) AS DECIMAL(18,4)) AS raw_labor_cost,
         CAST(COALESCE(f_raw_hours, f_hours) AS DECIMAL(18,4)) AS raw_labor_hours
  FROM record_last),
text_norm AS (
  SELECT path, received_at, regexp_replace(txt, '\s+', ' ', 'g') AS t
  FROM payroll_files WHERE fmt = 'text' AND ends_with(path, '.txt')),
text_blocks AS (
  SELECT path, received_at,
         regexp_extract_all(t, '\b(\d{4}-\d{2}-\d{2})\b', 1) AS dates,
         regexp_split_to_array(t, '\b\d{4}-\d{2}-\d{2}\b') AS bodies
  FROM text_norm),
text_block AS (
  SELECT path, received_at, i, dates[i] AS wk, bodies[i + 1] AS body
  FROM text_blocks, range(1, len(dates) + 1) r(i)),
text_match AS (
  SELECT path, received_at, i, wk,
         regexp_extract_all(body, '(?i)\b([A-Z]{2,3})\b\s+raw_labor_cost\s+([0-9]*\.?[0-9]+)\s+raw_labor_hours\s+([0-9]*\.?[0-9]+)', 1) AS sites,
         regexp_extract_all(body, '(?i)\b([A-Z]{2,3})\b\s+raw_labor_cost\s+([0-9]*\.?[0-9]+)\s+raw_labor_hours\s+([0-9]*\.?[0-9]+)', 2) AS costs,
         regexp_extract_all(body, '(?i)\b([A-Z]{2,3})\b\s+raw_labor_cost\s+([0-9]*\.?[0-9]+)\s+raw_labor_hours\s+([0-9]*\.?[0-9]+)', 3) AS hours
  FROM text_block),
text_rows AS (
  SELECT path, received_at,
         ROW_NUMBER() OVER (PARTITION BY path ORDER BY i, j) - 1 AS position,
         TRY_CAST(wk AS DATE) AS week_start, upper(sites[j]) AS warehouse,
         CAST(costs[j] AS DECIMAL(18,4)) AS raw_labor_cost, CAST(hours[j] AS DECIMAL(18,4)) AS raw_labor_hours
  FROM text_match, range(1, len(sites) + 1) r(j)),
payroll_rows AS (
  SELECT path, received_at, position, week_start, warehouse, raw_labor_cost, raw_labor_hours FROM nested_rows
  UNION ALL SELECT path, received_at, position, week_start, warehouse, raw_labor_cost, raw_labor_hours FROM record_rows
  UNION ALL SELECT path, received_at, position, week_start, warehouse, raw_labor_cost, raw_labor_hours FROM text_rows),
payroll AS (
  SELECT week_start, warehouse, raw_labor_cost, raw_labor_hours FROM payroll_rows
  QUALIFY ROW_NUMBER() OVER (PARTITION BY week_start, warehouse ORDER BY received_at DESC, path DESC, position DESC) = 1)
"""

PAYROLL_NESTED_JSON_SQL = "WITH " + PAYROLL_SQL_CTES + """
SELECT path, week_start, warehouse, CAST(position AS INTEGER) AS position, raw_labor_cost, raw_labor_hours
FROM nested_rows"""

PAYROLL_RECORD_JSON_SQL = "WITH " + PAYROLL_SQL_CTES + """
SELECT path, position, week_start, warehouse, raw_labor_cost, raw_labor_hours FROM record_rows"""

PAYROLL_TEXT_DUMP_SQL = "WITH " + PAYROLL_SQL_CTES + """
SELECT path, CAST(position AS INTEGER) AS position, week_start, warehouse, raw_labor_cost, raw_labor_hours
FROM text_rows"""

PAYROLL_HISTORY_LOAD_SQL = "WITH " + PAYROLL_SQL_CTES + " SELECT * FROM payroll"

PAYROLL_DUPLICATE_KEYS_SQL = "WITH " + PAYROLL_SQL_CTES + """
SELECT week_start, warehouse, CAST(COUNT(*) AS BIGINT) AS occurrences, CAST(COUNT(DISTINCT path) AS BIGINT) AS files
FROM payroll_rows WHERE week_start IS NOT NULL AND warehouse IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > 1"""

PAYROLL_FORMAT_ROUTING_SQL = "WITH " + PAYROLL_SQL_CTES + """
SELECT f.path, f.received_at, f.fmt AS format, CAST(COUNT(r.path) AS BIGINT) AS rows,
       MIN(r.week_start) AS first_week, MAX(r.week_start) AS last_week
FROM payroll_files f
LEFT JOIN (SELECT path, week_start FROM nested_rows UNION ALL SELECT path, week_start FROM record_rows
           UNION ALL SELECT path, week_start FROM text_rows) r ON r.path = f.path
GROUP BY 1, 2, 3"""

GOALS_SQL_CTES = r"""
goal_labels AS (
  SELECT f.path, f.received_at, j.key AS k, j.value AS v, j.type AS ty, j.id AS id
  FROM inbox_files f, json_each(decode(f.content)) j WHERE starts_with(f.path, 'goals/')),
goal_labels_d AS (
  SELECT path, received_at, k, MIN(id) AS lpos, arg_max(v, id) AS v, arg_max(ty, id) AS ty
  FROM goal_labels GROUP BY path, received_at, k),
goal_sites AS (
  SELECT l.path, l.received_at, l.k AS lk, l.lpos, s.key AS k, s.value AS v, s.id AS id
  FROM goal_labels_d l, json_each(l.v) s WHERE l.ty = 'OBJECT'),
goal_sites_d AS (
  SELECT path, received_at, lk, lpos, k, MIN(id) AS spos, arg_max(v, id) AS v
  FROM goal_sites GROUP BY path, received_at, lk, lpos, k),
goal_metrics AS (
  SELECT s.path, s.received_at, s.lk, s.lpos, s.k, s.spos, m.key AS mk,
         json_extract_string(m.value, '$') AS mv, m.id AS mid
  FROM goal_sites_d s LEFT JOIN LATERAL (SELECT * FROM json_each(s.v)) m ON TRUE),
goal_raw AS (
  SELECT path, received_at, lk AS label, k,
         ROW_NUMBER() OVER (PARTITION BY path ORDER BY lpos, spos) - 1 AS position,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'raw_labor_cost/case_goal')[-1] AS g1,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'labor_cost_with_pto/case_goal')[-1] AS g2,
         list(mv ORDER BY mid) FILTER (WHERE mk = 'loaded_labor_cost/case_goal')[-1] AS g3
  FROM goal_metrics GROUP BY path, received_at, lk, lpos, k, spos),
goal_typed AS (
  SELECT path, received_at, position,
         CASE WHEN regexp_full_match(label, '\d{4}') THEN 'year'
              WHEN regexp_full_match(label, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(label AS DATE) IS NOT NULL
              THEN 'period' END AS grain,
         CASE WHEN NOT regexp_full_match(label, '\d{4}') THEN TRY_CAST(label AS DATE) END AS week_start,
         CASE WHEN regexp_full_match(label, '\d{4}') THEN CAST(label AS INTEGER) END AS goal_year,
         upper(regexp_replace(k, '^\s+|\s+$', '', 'g')) AS warehouse,
         CASE WHEN regexp_full_match(g1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(g1) AS DOUBLE) END
           AS raw_labor_cost_per_case_goal,
         CASE WHEN regexp_full_match(g2, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(g2) AS DOUBLE) END
           AS labor_cost_with_pto_per_case_goal,
         CASE WHEN regexp_full_match(g3, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(g3) AS DOUBLE) END
           AS loaded_labor_cost_per_case_goal
  FROM goal_raw),
goals AS (
  SELECT grain, week_start, goal_year, warehouse, raw_labor_cost_per_case_goal,
         labor_cost_with_pto_per_case_goal, loaded_labor_cost_per_case_goal
  FROM goal_typed WHERE grain IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY grain, week_start, goal_year, warehouse
                             ORDER BY received_at DESC, path DESC, position DESC) = 1),
goal_anchors AS (
  SELECT period_start,
         COALESCE(LEAD(period_start) OVER (ORDER BY period_start),
                  CAST(date_trunc('month', period_start) + INTERVAL 2 MONTH AS DATE)
                  + CAST((7 - dayofweek(CAST(date_trunc('month', period_start) + INTERVAL 2 MONTH AS DATE))) % 7 AS INTEGER))
           AS period_end_excl
  FROM (SELECT DISTINCT week_start AS period_start FROM goals WHERE grain = 'period') a),
goal_weeks AS (
  SELECT CAST(w.week_start AS DATE) AS week_start, g.warehouse, a.period_start, a.period_end_excl,
         g.raw_labor_cost_per_case_goal, g.labor_cost_with_pto_per_case_goal, g.loaded_labor_cost_per_case_goal
  FROM goal_anchors a
  JOIN goals g ON g.grain = 'period' AND g.week_start = a.period_start,
  LATERAL (SELECT UNNEST(generate_series(CAST(a.period_start AS TIMESTAMP),
                                         CAST(a.period_end_excl AS TIMESTAMP) - INTERVAL 1 DAY,
                                         INTERVAL 7 DAY)) AS week_start) w)
"""

GOALS_JSON_SQL = "WITH " + GOALS_SQL_CTES + " SELECT * FROM goals"

ANNUAL_GOAL_ROWS_SQL = "WITH " + GOALS_SQL_CTES + """
SELECT goal_year, warehouse, raw_labor_cost_per_case_goal, labor_cost_with_pto_per_case_goal,
       loaded_labor_cost_per_case_goal
FROM goals WHERE grain = 'year'"""
