"""Removal of long byte strings that occur more than once anywhere in a collection of texts.

In suffix order, all suffixes that begin with the same ``length`` bytes stand together.
The longest previous factor at a place reaches ``length`` exactly if its run holds a
smaller position, and the longest next factor if it holds a larger one. So the runs are
all that is needed of the suffix order, and Spark forms them by hash instead of sorting
every suffix.

To form runs only where something can repeat, every ``length``-byte window is first
represented by the smallest hash among its ``ANCHOR``-byte strings. Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so a text comes down to a
row per few dozen bytes. Windows with an anchor that occurs once are unique; stretches
with equal anchors and equal bytes repeat as a whole. The rest is compared in two steps:
first the bytes that ``STEP`` neighbouring windows have in common, then, where those
repeat, window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sitekpi.llm.arrow import add_columns
from sitekpi.llm.rolling import BLOCK, INVERSE, mixed, powers, running_sums, substring_hashes
from sitekpi.session import materialize

ANCHOR = 88
STEP = 28
# Kinds of stretches: repeated as a whole, or to be compared window by window.
WHOLE, OPEN, PARTNER = 0, 1, 2


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def stretches(data: np.ndarray, length: int) -> list[tuple[np.ndarray, ...]]:
    """(anchor, hash of all bytes, first window, number of windows, anchor's place in the first) of neighbouring windows with one anchor."""
    found = []
    for start in range(0, max(0, len(data) - length + 1), BLOCK // 2):
        part = data[start : start + BLOCK // 2 + length - 1]
        sums = running_sums(part)
        size = len(part) - ANCHOR + 1
        grams = mixed((sums[ANCHOR:] - sums[:size]) * powers(INVERSE, len(sums))[:size])
        # The place of the smallest hash in each window: places in the low bits, minima over doubling spans.
        low = np.uint64(BLOCK - 1)
        least, span, wanted = (grams & ~low) | np.arange(size, dtype=np.uint64), 1, length - ANCHOR + 1
        while 2 * span <= wanted:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < wanted:
            least = np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=len(place))
        found.append((grams[place[first]], substring_hashes(sums, first, first + count + length - 1), first + start, count, place[first] - first))
    return found


def _window_hashes(data: np.ndarray, first: int, count: int, length: int) -> np.ndarray:
    sums = running_sums(data[first : first + count + length - 1])
    starts = np.arange(count)
    return substring_hashes(sums, starts, starts + length)


def _stretch_table(texts: DataFrame, length: int) -> DataFrame:
    kind = StructType([StructField("anchor", LongType()), StructField("bytes", LongType()), StructField("first", LongType()), StructField("windows", IntegerType()), StructField("at", IntegerType())])

    def make():
        def find(rows):
            parts, sizes = [], [0]
            for t in rows:
                found = stretches(np.frombuffer(_bytes(t), np.uint8), length)
                parts += found
                sizes.append(sum(len(p[0]) for p in found))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
            arrays = [pa.array(c.view(np.int64)) for c in columns[:3]] + [pa.array(c.astype(np.int32)) for c in columns[3:]]
            values = pa.StructArray.from_arrays(arrays, ["anchor", "bytes", "first", "windows", "at"])
            return [pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), values)]

        return find

    return add_columns(texts, "_text", [StructField("_found", ArrayType(kind))], make).select("_key", F.inline("_found"))


def _cores(texts: DataFrame, length: int) -> DataFrame:
    """(hash, _key, first, windows, open): up to ``STEP`` neighbouring windows and the bytes that all of them hold.

    Windows are grouped by their anchor's place in them, so equal windows fall into groups with equal bytes.
    """

    def find(data, s):
        end = s["at"] + 1
        for group in range(max(0, end - s["windows"]) // STEP, s["at"] // STEP + 1):
            low, high = max(0, end - STEP * (group + 1)), min(s["windows"], end - STEP * group)
            start = s["first"] + s["at"] - STEP * group
            yield xxhash.xxh3_64_intdigest(data[start : start + length - STEP + 1]) - (1 << 63), s["first"] + low, high - low, int(s["kind"] == OPEN)

    return _compared(texts, find, ["hash", "first", "windows", "open"])


def _opened(texts: DataFrame, length: int) -> DataFrame:
    """(hash, _key, place, open) of the single windows that are to be compared."""

    def find(data, s):
        hashes = _window_hashes(np.frombuffer(data, np.uint8), s["first"], s["windows"], length)
        return ((h, s["first"] + i, s["open"]) for i, h in enumerate(hashes.view(np.int64).tolist()))

    return _compared(texts, find, ["hash", "place", "open"])


def _compared(texts: DataFrame, find: Callable, names: list[str]) -> DataFrame:
    """Rows that ``find`` gives for the bytes of a text and each of its stretches that don't repeat as a whole."""
    kind = StructType([StructField(n, LongType()) for n in names])

    def make():
        def each(rows):
            lists = []
            for r in rows:
                data = _bytes(r["text"])
                lists.append([dict(zip(names, x)) for s in r["stretches"] if s.get("kind") != WHOLE for x in find(data, s)])
            return [pa.array(lists, pa.list_(pa.struct([(n, pa.int64()) for n in names])))]

        return each

    return add_columns(texts, "_row", [StructField("_found", ArrayType(kind))], make).select("_key", F.inline("_found"))


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """(_key, spans, sha) from texts with their repeated stretches and places."""
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])

    def make():
        def cut(rows):
            spans, digests = [], []
            for r in rows:
                data = np.frombuffer(_bytes(r["text"]), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for s in r["stretches"]:
                    if s["kind"] != OPEN:
                        change[s["first"]] += 1
                        change[s["first"] + s["windows"] + length - 1] -= 1
                places = np.array(r["places"] or [], np.int64)
                np.add.at(change, places, 1)
                np.add.at(change, places + length, -1)
                covered = np.cumsum(change[:-1]) > 0
                edges = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
                spans.append([{"start": a, "end": b} for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist())])
                digests.append(hashlib.sha256(data[~covered].tobytes()).hexdigest())
            return [pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(digests)]

        return cut

    return add_columns(texts, "_row", [StructField("spans", ArrayType(span)), StructField("_sha", StringType())], make)


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, n_bytes, spans and kept_sha256.

    spans are the maximal byte ranges [start, end) of the UTF-8 text covered by strings of
    ``length`` bytes that also start anywhere else, in the same text or another;
    kept_sha256 is the digest of the other bytes. Null texts count as empty. Each row is a
    text of its own, so repeated rows repeat each other. ``length`` must exceed ``ANCHOR``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_key"), text.alias("_text"))
    long_rows = rows.where(F.octet_length("_text") >= length)
    table = _stretch_table(long_rows.select("_key", "_text"), length)

    anchors = table.groupBy("anchor").agg(F.count("*").alias("n"), F.min("bytes").alias("_low"), F.max("bytes").alias("_high")).where("n > 1")
    hits = materialize(table.join(anchors.select("anchor", (F.col("_low") == F.col("_high")).alias("same")), "anchor"), "repeated-anchors")
    whole = hits.where("same").select("_key", "first", "windows", "at", F.lit(WHOLE).alias("kind"))
    # One place for each different stretch of an anchor; a stretch found once is open.
    place = F.struct("_key", "first", "windows", "at")
    different = hits.where("NOT same").groupBy("anchor", "bytes").agg(F.count("*").alias("n"), F.min(place).alias("p"))
    compared = different.select("p.*", F.when(F.col("n") == 1, OPEN).otherwise(PARTNER).alias("kind"))
    others = hits.where("NOT same").join(different.where("n > 1").select("anchor", "bytes"), ["anchor", "bytes"]).select("_key", "first", "windows", "at", F.lit(WHOLE).alias("kind"))
    wanted = whole.unionByName(compared).unionByName(others).groupBy("_key").agg(F.collect_set(F.struct("first", "windows", "at", "kind")).alias("stretches"))

    texts = long_rows.groupBy("_key").agg(F.first("_text").alias("_text"))
    found = materialize(texts.join(wanted, "_key"), "texts-with-repeats")
    cores = materialize(_cores(found.select("_key", F.struct(F.col("_text").alias("text"), "stretches").alias("_row")), length), "window-groups")
    shared = cores.groupBy("hash").agg(F.count("*").alias("n"), F.max("open").alias("any")).where("n > 1 AND any = 1").select("hash")
    near = cores.join(shared, "hash").groupBy("_key").agg(F.collect_list(F.struct("first", "windows", "open")).alias("near"))
    close = found.select("_key", "_text").join(near, "_key").select("_key", F.struct(F.col("_text").alias("text"), F.col("near").alias("stretches")).alias("_row"))
    windows = materialize(_opened(close, length), "open-windows")
    runs = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    places = windows.where("open = 1").join(runs, "hash").groupBy("_key").agg(F.collect_list("place").alias("places"))
    ready = found.join(places, "_key", "left").select("_key", F.struct(F.col("_text").alias("text"), "stretches", "places").alias("_row"))
    cut = _cut(ready, length).withColumnRenamed("_key", "_of")

    slim = rows.select("_id", "_key", F.octet_length("_text").cast("long").alias("n_bytes"), F.sha2("_text", 256).alias("_all"))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return slim.join(cut, F.col("_key") == F.col("_of"), "left").select(
        F.col("_id").alias(id_col), "n_bytes", F.coalesce("spans", none).alias("spans"), F.coalesce("_sha", "_all").alias("kept_sha256")
    )
