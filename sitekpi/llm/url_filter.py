"""Judgement of web addresses: host and path rules first, a character language model for the rest.

Addresses that a rule decides are the examples of two smoothed Markov models, one for
allowed and one for blocked addresses. Each character is predicted from up to
``CONTEXT`` characters before it; the longer the context was seen, the more it counts.
An address is scored by the mean difference of its characters' log-likelihoods, and the
threshold is set on examples that the models were not fitted on. Only built-in column
functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitekpi.session import materialize

CONTEXT = 4
# Weight of the shorter context's prediction, in observations.
SMOOTHING = 2.0
# Characters that may occur, for the prediction without any context.
ALPHABET = 64
# One example in this many sets the threshold instead of fitting the models.
HELD_OUT = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, with A-Z in lower case, and the path up to a query or fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path``) that fits; a rule also fits subdomains and longer paths."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _log_ratios(grams: DataFrame) -> DataFrame:
    """Per gram (context and character): log of its probability among allowed over that among blocked addresses."""
    scored = grams.withColumns({"_p_allow": F.lit(1.0 / ALPHABET), "_p_block": F.lit(1.0 / ALPHABET)})
    for size in range(CONTEXT + 1):
        tail = F.substring("gram", CONTEXT + 1 - size, size + 1)
        before = F.substring("gram", CONTEXT + 1 - size, size)
        full = grams.groupBy(tail.alias("_tail")).agg(F.sum("allow").alias("_a"), F.sum("block").alias("_b"))
        context = grams.groupBy(before.alias("_before")).agg(F.sum("allow").alias("_all_a"), F.sum("block").alias("_all_b"))
        joined = scored.join(full, tail == F.col("_tail")).join(context, before == F.col("_before"))
        scored = joined.select(
            "gram",
            ((F.col("_a") + SMOOTHING * F.col("_p_allow")) / (F.col("_all_a") + SMOOTHING)).alias("_p_allow"),
            ((F.col("_b") + SMOOTHING * F.col("_p_block")) / (F.col("_all_b") + SMOOTHING)).alias("_p_block"),
        )
    return scored.select("gram", F.log(F.col("_p_allow") / F.col("_p_block")).alias("ratio"))


def _threshold(examples: DataFrame) -> float | None:
    """The score, in steps of 0.01, with the smallest sum of both error rates; None without examples of both kinds."""
    steps = examples.groupBy(F.round("score", 2).alias("step"), "label").agg(F.sum("n").alias("n")).collect()
    totals = {k: sum(r["n"] for r in steps if r["label"] == k) for k in ("allow", "block")}
    if not all(totals.values()):
        return None
    allowed_below, blocked_above, best = 0.0, 1.0, (1.0, float("-inf"))
    for value in sorted({r["step"] for r in steps}):
        best = min(best, (allowed_below + blocked_above, value))
        for r in (r for r in steps if r["step"] == value):
            if r["label"] == "allow":
                allowed_below += r["n"] / totals["allow"]
            else:
                blocked_above -= r["n"] / totals["block"]
    return best[1] - 0.005


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: ``id_col``, host, path, rule, verdict (``allow`` or ``block``) and score.

    ``rules`` maps ``host/path`` to a verdict. Without a fitting rule the language models
    decide: blocked if the score is below the threshold. An address without a host and a
    path, and any address when the rules give no examples of both kinds, is allowed. Null
    ids and repeated rows are judged like any other.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    label = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        label = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(label)
    ruled = ruled.withColumn("label", label)

    # Equal addresses are scored once.
    address = F.concat("host", "path")
    urls = ruled.groupBy(address.alias("address")).agg(F.first("label").alias("label"), F.count("*").alias("n")).where("address != ''")
    urls = urls.withColumn("fits", F.col("label").isNotNull() & (F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) != 0))
    padded = F.concat(F.lit("\x02" * CONTEXT), "address", F.lit("\x03"))
    starts = F.sequence(F.lit(1), F.length("address") + 1)
    grams = F.transform(starts, lambda i: F.substring(F.col("_padded"), i, F.lit(CONTEXT + 1)))
    pieces = materialize(urls.withColumn("_padded", padded).select("address", "label", "n", "fits", grams.alias("grams")), "url-grams")
    exploded = pieces.select("address", "label", "n", "fits", F.explode("grams").alias("gram"))
    counts = exploded.groupBy("gram").agg(
        *[F.sum(F.when(F.col("fits") & (F.col("label") == k), F.col("n")).otherwise(0)).alias(k) for k in ("allow", "block")]
    )
    ratios = materialize(_log_ratios(materialize(counts, "url-gram-counts")), "url-model")
    scores = exploded.join(ratios, "gram").groupBy("address").agg(F.avg("ratio").alias("score"), F.first("label").alias("label"), F.first("n").alias("n"), F.first("fits").alias("fits"))
    scores = materialize(scores, "url-scores")
    threshold = _threshold(scores.where("label IS NOT NULL AND NOT fits"))

    judged = ruled.join(scores.select("address", "score"), F.concat("host", "path") == F.col("address"), "left")
    model = F.when(F.col("score") < F.lit(threshold), "block").otherwise("allow")
    return judged.select(F.col("_id").alias(id_col), "host", "path", "rule", F.coalesce("label", model).alias("verdict"), "score")
