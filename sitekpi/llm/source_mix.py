"""Mixing of text sources to target weights, by Sainte-Laguë apportionment of equal blocks of words.

A source's target is its weighted share of the mix, held to a number of passes over its
text. The mix is then dealt out in blocks of equal size: each block goes to the source with
the highest quotient, and a source's blocks go in the same way to its shards. In a shard
the documents stand in a seeded order, and its quota is a seeded run of blocks around them,
after as many whole passes as fit. So most documents are taken whole, and at most two of a shard are cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitekpi.session import materialize

# Words in a block, and about how many a shard holds.
BLOCK_WORDS = 16
SHARD_WORDS = 50_000_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str = "text"):
    """Words of a text: runs of other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, passes: float) -> np.ndarray:
    """Words to take from each source: ``share`` of all words by weight, at most ``passes`` times a source's size.

    What exceeds that limit is shared out by weight among the others, until none is above.
    """
    most = passes * np.asarray(sizes, float)
    weights = np.asarray(weights, float)
    targets = np.zeros(len(most))
    free = (most > 0) & (weights > 0)
    rest = min(share * float(np.sum(sizes)), most[free].sum())
    while free.any():
        targets[free] = rest * weights[free] / weights[free].sum()
        over = free & (targets >= most)
        if not over.any():
            break
        targets[over] = most[over]
        rest -= most[over].sum()
        free &= ~over
    return np.minimum(np.maximum(targets, 0), most)


def apportion(seats: int, weights: Sequence[float], most: Sequence[int]) -> np.ndarray:
    """Sainte-Laguë: each seat goes to the highest weight / (2 * seats held + 1), equal quotients in order, none beyond ``most``."""
    weights, most = np.asarray(weights, float), np.where(np.asarray(weights, float) > 0, most, 0).astype(np.int64)
    seats = min(int(seats), int(most.sum()))

    def held(divisor):
        with np.errstate(over="ignore"):
            return np.floor(np.minimum(most, weights / divisor + 0.5)).astype(np.int64)

    # The seats that every divisor above the final one gives are certain; those left over go one by one.
    low, high = 0.0, 2 * weights.max(initial=1.0) + 1
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if held(middle).sum() > seats else (low, middle)
    taken = held(high)
    queue = [(-weights[i] / (2 * int(taken[i]) + 1), i) for i in np.flatnonzero(taken < most)]
    heapq.heapify(queue)
    for _ in range(seats - int(taken.sum())):
        i = heapq.heappop(queue)[1]
        taken[i] += 1
        if taken[i] < most[i]:
            heapq.heappush(queue, (-weights[i] / (2 * int(taken[i]) + 1), i))
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.5,
    passes: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``id_col``, ``source_col``, size, source_size, target, repeats and spans.

    The mix has ``share`` times the words of all documents, shared by the ``weights`` of the
    sources (null is a source too; one without a weight gives nothing), but no more than
    ``passes`` times a source. It takes a document ``repeats`` times whole, and besides the
    words of its ``spans`` (start and end, from 0). The same rows and ``seed`` give the same
    mix. Null and empty texts have size 0 and give nothing; repeated rows and null ids are
    documents like any other; an empty table gives an empty result.

    The driver holds one number per source and per shard of ``SHARD_WORDS`` words.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = materialize(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), word_count(text_col).alias("size"), order.alias("_order")), "mix-sizes")

    sizes = {r["_source"]: r["n"] for r in sized.groupBy("_source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_targets([sizes[s] for s in names], [weights.get(s, 0.0) for s in names], share, passes)
    source_rows = [(s, sizes[s], float(t), -(-sizes[s] // SHARD_WORDS) or 1) for s, t in zip(names, targets)]
    sources = spark.createDataFrame(source_rows, "_of string, source_size long, target double, _shards long")
    shard = F.pmod(F.xxhash64("_order"), F.col("_shards"))
    dealt = sized.join(sources, F.col("_source").eqNullSafe(F.col("_of"))).withColumn("_shard", shard)

    counted = sorted(((r["_of"], r["_shard"], r["n"]) for r in dealt.groupBy("_of", "_shard").agg(F.sum("size").alias("n")).collect()), key=lambda r: (r[0] is None, r[0] or "", r[1]))
    blocks = np.array([-(-n // BLOCK_WORDS) for *_, n in counted], np.int64)
    owner = np.array([names.index(s) for s, *_ in counted], np.int64)
    quotas = apportion(round(targets.sum() / BLOCK_WORDS), targets, np.bincount(owner, passes * blocks, len(names)))
    plan = []
    for k, quota in enumerate(quotas):
        own = np.flatnonzero(owner == k)
        plan += [(*counted[i][:2], int(blocks[i]), int(q)) for i, q in zip(own, apportion(quota, [counted[i][2] for i in own], passes * blocks[own]))]
    shards = spark.createDataFrame(plan, "_in string, _number long, _blocks long, _quota long")

    ordered = Window.partitionBy("_of", "_shard").orderBy("_order", "_id", "size")
    placed = dealt.withColumn("_end", F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(shards, F.col("_of").eqNullSafe(F.col("_in")) & (F.col("_shard") == F.col("_number")))
    run = placed.select(
        *[F.col(c) for c in ("_id", "_source", "size", "source_size", "target")],
        (F.col("_end") - F.col("size")).alias("_start"),
        F.expr("IF(_blocks = 0, 0, _quota DIV _blocks)").cast("int").alias("repeats"),
        F.expr("IF(_blocks = 0, 0, _quota % _blocks)").alias("_taken"),
        F.expr(f"IF(_blocks = 0, 0, pmod(xxhash64({int(seed)}, _in, _shard), _blocks))").alias("_first"),
        "_blocks",
    )
    # The run starts at block _first; what exceeds the last block continues at the first one.
    ends = F.col("_first") + F.col("_taken")
    parts = [(F.lit(0), ends - F.col("_blocks")), (F.col("_first"), F.least(ends, F.col("_blocks")))]
    spans = [
        F.struct(
            F.greatest(first * BLOCK_WORDS - F.col("_start"), F.lit(0)).cast("long").alias("start"),
            F.least(last * BLOCK_WORDS - F.col("_start"), F.col("size")).cast("long").alias("end"),
        )
        for first, last in parts
    ]
    return run.select(
        F.col("_id").alias(id_col), F.col("_source").alias(source_col), "size", "source_size", "target", "repeats",
        F.filter(F.array(*spans), lambda s: s["end"] > s["start"]).alias("spans"),
    )
