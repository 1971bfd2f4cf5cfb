"""Quality rules: counts of words, symbols and repeats per text, and robust outlier rejection.

Only built-in column functions are used. A text first has to pass two plain rules (enough
words, not mostly repeated ones). The others are judged against their own language and
source: the centre and covariance of the transformed counts are estimated by the minimum
covariance determinant method, so junk in a source does not blur the picture of its
normal texts, and texts far from the centre are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitekpi.session import materialize

MIN_WORDS = 50
# Percent of a text's words that may lie in repeated three-word windows.
MAX_REPEATED = 50
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Share of a group that the estimate is fitted on, and the factor by which the covariance of
# that share of a five-dimensional normal distribution is too small.
CORE_SHARE = 0.6
CONSISTENCY = 1.68
# After a step from every start, the best one goes on until the determinant stops falling, or for
# so many steps: each reads the statistics of all texts twice, and the first ones gain most.
MOST_STEPS = 2
# Texts that the estimate of the wider group (the language, or all texts) counts for.
WIDER_TEXTS = 50
# Rejected beyond this squared distance; texts of a normal distribution with five
# dimensions pass it about once in ten million.
MAX_DISTANCE = 42.0
# Standard deviations below which a statistic does not count as varying.
FLOORS = {"length": 0.5, "word_length": 0.1, "symbols": 0.15, "dup_lines": 0.15, "repeats": 0.1}


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` in place of ``text_col``; null texts have no words.

    Words are runs of characters other than ASCII white space. n_dup_lines counts lines
    with a word that equal an earlier line, n_repeat_words the words in three-word
    windows that occur at least twice in the text.
    """
    rest = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    core = F.trim(text, F.lit(SPACES))
    words = F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")
    split = docs.select(
        *rest,
        words.alias("_words"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    w = F.col("_words")
    windows = F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    )
    hashed = split.select(
        *rest,
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        windows.alias("_windows"),
    )
    h = F.col("_windows")
    has_repeats = F.size(F.array_distinct(h)) < F.size(h)
    ordered = hashed.withColumn(
        "_ordered", F.when(has_repeats, F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    ).drop("_windows")
    o = F.col("_ordered")
    repeated = F.filter(o, lambda x, j: (x["h"] == F.get(o, j - 1)["h"]) | (x["h"] == F.get(o, j + 1)["h"]))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return ordered.select(*rest, *COUNTS[:4], F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words")).withColumn(
        "n_repeat_words", F.greatest("n_repeat_words", F.lit(0))
    )


def statistics() -> dict[str, Column]:
    """Transformed counts whose spread is about normal for ordinary texts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.log(words),
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.log1p(10 * F.col("n_symbols") / words),
        "dup_lines": F.log1p(10 * F.col("n_dup_lines") / words),
        "repeats": F.col("n_repeat_words") / words,
    }


def _sum(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _placed(rows: DataFrame, fits: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with _y_*, their place in units of their group's spread, by its centre and Cholesky factor."""
    joined = rows.join(fits, F.col("_group") == F.col("_fit"), "left").drop("_fit")
    for i, a in enumerate(names):
        known = [F.col(f"_l_{a}_{b}") * F.col(f"_y_{b}") for b in names[:i]]
        joined = joined.withColumn(f"_y_{a}", (F.col(a) - F.col(f"_m_{a}") - (_sum(known) if known else F.lit(0.0))) / F.col(f"_l_{a}_{a}"))
    return joined.select(*rows.columns, *[f"_y_{a}" for a in names])


def _distances(rows: DataFrame, fits: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with _d, the squared Mahalanobis distance from their group's centre."""
    return _placed(rows, fits, names).select(*rows.columns, _sum([F.col(f"_y_{a}") * F.col(f"_y_{a}") for a in names]).alias("_d"))


def _core_moments(near: DataFrame, names: list[str]) -> DataFrame:
    """Per group: number of rows, and centre _m_* and covariance _c_* of the share of them with the least _d."""
    bounds = near.groupBy(F.col("_group").alias("_near")).agg(F.percentile_approx("_d", CORE_SHARE, 1000).alias("_bound"), F.count("*").alias("_size"))
    core = near.join(bounds, F.col("_group") == F.col("_near")).where("_d <= _bound")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    return core.groupBy(F.col("_group").alias("_fit")).agg(
        F.first("_size").alias("_size"), *[F.avg(a).alias(f"_m_{a}") for a in names], *[F.covar_pop(a, b).alias(f"_c_{a}_{b}") for a, b in pairs]
    )


def _factored(moments: DataFrame, names: list[str], scale: float = 1.0) -> DataFrame:
    """Per group: centre, Cholesky factor _l_* of ``scale`` times the covariance, with variances held above their floors, and _spread, the log of its determinant."""
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            left = scale * F.col(f"_c_{a}_{b}")
            if a == b:
                left = left + F.lit(FLOORS[a] ** 2)
            if j:
                left = left - _sum([F.col(f"_l_{a}_{c}") * F.col(f"_l_{b}_{c}") for c in names[:j]])
            value = F.sqrt(F.greatest(left, F.lit(1e-9))) if a == b else left / F.col(f"_l_{b}_{b}")
            moments = moments.withColumn(f"_l_{a}_{b}", value)
    return moments.withColumn("_spread", 2 * _sum([F.log(f"_l_{a}_{a}") for a in names]))


def _start(rows: DataFrame, names: list[str]) -> DataFrame:
    """First estimate per group: medians, and independent spreads from the quartiles."""
    quarters = rows.groupBy(F.col("_group").alias("_fit")).agg(
        *[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"_q_{a}") for a in names]
    )
    spread = {a: F.sqrt(F.pow((F.col(f"_q_{a}")[2] - F.col(f"_q_{a}")[0]) / 1.349, 2) + FLOORS[a] ** 2) for a in names}
    return quarters.select(
        "_fit",
        *[F.col(f"_q_{a}")[1].alias(f"_m_{a}") for a in names],
        *[(spread[a] if a == b else F.lit(0.0)).alias(f"_l_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]],
    )


def least_determinant(rows: DataFrame, names: list[str], most_steps: int = MOST_STEPS) -> DataFrame:
    """Minimum covariance determinant estimate per _group: size _size, centre _m_* and covariance _c_*.

    There are three starts: the rows closest to the medians by the sum of squares, the
    largest and the sum of their deviations. A step fits the closest rows and looks which are
    closest by that fit; the determinant never grows.
    """
    placed = _placed(rows, materialize(_start(rows, names), "quality-fit"), names)
    size = F.array(*[F.abs(f"_y_{a}") for a in names])
    total = F.aggregate(size, F.lit(0.0), lambda s, x: s + x)
    starts = F.array(F.aggregate(size, F.lit(0.0), lambda s, x: s + x * x), F.array_max(size), total)
    tried = placed.select(F.col("_group").alias("_of"), *names, F.posexplode(starts).alias("_turn", "_d"))
    tried = tried.select(F.struct("_of", "_turn").alias("_group"), *names, "_d")
    fits = materialize(_factored(_core_moments(tried, names), names), "quality-fit")
    best = fits.groupBy(F.col("_fit._of").alias("_best")).agg(F.min_by(F.struct(*[c for c in fits.columns if c != "_fit"]), F.struct("_spread", "_fit._turn")).alias("_v"))
    fits = best.select(F.col("_best").alias("_fit"), "_v.*")
    for _ in range(most_steps):
        after = materialize(_factored(_core_moments(_distances(rows, fits, names), names), names), "quality-fit")
        fall = fits.select(F.col("_fit").alias("_before"), F.col("_spread").alias("_was")).join(after, F.col("_before") == F.col("_fit")).agg(F.max(F.col("_was") - F.col("_spread"))).first()[0]
        fits = after
        if fall is None or fall < 1e-3:
            break
    return fits.select("_fit", "_size", *[c for c in fits.columns if c.startswith(("_m_", "_c_"))])


def _shrunk(moments: DataFrame, levels: int) -> DataFrame:
    """Estimates of the narrowest groups, each drawn towards that of the group around it by the sizes of both."""
    values = [c for c in moments.columns if c.startswith(("_m_", "_c_"))]
    wider = moments.where(F.size("_fit") == 0)
    for level in range(1, levels + 1):
        outer = wider.select(F.col("_fit").alias("_outer"), *[F.col(c).alias(f"_o{c}") for c in values])
        own = moments.where(F.size("_fit") == level).join(outer, F.slice("_fit", 1, level - 1) == F.col("_outer"))
        drawn = [((F.col("_size") * F.col(c) + WIDER_TEXTS * F.col(f"_o{c}")) / (F.col("_size") + WIDER_TEXTS)).alias(c) for c in values]
        wider = own.select("_fit", "_size", *drawn)
    return wider


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per row: ``id_col``, the counts of ``text_counts``, base_failed, distance and kept.

    base_failed: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED`` percent of
    them in repeated windows. The other rows are kept unless their distance exceeds
    ``MAX_DISTANCE``. Groups come from the columns ``by``, null being a value of its own.
    The estimate of a group is drawn towards that of all rows sharing the first of these
    columns, and so on up to all rows: the smaller the group, the more. Null or empty texts
    fail. Repeated rows and null ids are judged like any other; an empty table gives an empty result.
    """
    labels = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null")) for c in by]
    chosen = docs.select(F.col(id_col).alias("_id"), F.array(*labels).alias("_by"), F.col(text_col).alias("_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counted = materialize(text_counts(chosen, "_text").withColumn("base_failed", failed), "quality-counts")

    stats = statistics()
    names = list(stats)
    columns = [c.alias(n) for n, c in stats.items()]
    groups = F.explode(F.array(*[F.slice("_by", 1, n) for n in range(len(by) + 1)])).alias("_group")
    grouped = materialize(counted.where("NOT base_failed").select(groups, *columns), "quality-statistics")
    moments = least_determinant(grouped, names)
    fits = materialize(_factored(_shrunk(moments, len(by)), names, CONSISTENCY), "quality-fit")
    judged = _distances(counted.select("_id", *COUNTS, "base_failed", F.col("_by").alias("_group"), *columns), fits, names)
    kept = ~F.col("base_failed") & (F.coalesce(F.col("_d"), F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select(F.col("_id").alias(id_col), *COUNTS, "base_failed", F.when(~F.col("base_failed"), F.col("_d")).alias("distance"), kept.alias("kept"))
