"""Packing of tokenized documents into sequences of a fixed length.

How documents fit together depends only on how many there are of each length, and that
histogram has at most one count per possible length. So the plan is made from the
histogram alone. Lengths are put into classes of near-equal ones, and patterns of a few
classes that fill a sequence get repeat counts, fitted to the histogram by non-negative
least squares and rounded. Within its classes, a pattern takes documents whose lengths add up
to a full sequence. What is left is packed best fit first. Spark then numbers the documents
of each length and every document finds its place in the plan by its number.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from sitekpi.llm.arrow import add_columns
from sitekpi.llm.tokenizing import encoded_slices, piece_encoder, read_definition
from sitekpi.session import materialize

# Documents of one length that are numbered by one task.
NUMBERED_TOGETHER = 1_000_000
# Classes of lengths, and most documents in a pattern of them.
CLASSES = 128
PATTERN_SIZE = 4
# Lowest classes, left out of patterns: their short documents fill the gaps in the end.
GAP_CLASSES = 4


def encode_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col``, one row per piece: piece, start, length and ids.

    A document's ids are the tokenizer's without special tokens, then ``end_id``; a null
    or empty text has only that. Only documents of more than ``max_tokens`` ids are cut,
    into pieces of that length and a rest. ids holds little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_file))
    end = int(end_id).to_bytes(4, "little")
    piece = StructType([StructField("piece", IntegerType()), StructField("start", LongType()), StructField("length", LongType()), StructField("ids", BinaryType())])
    arrow_piece = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def make():
        encoder = piece_encoder(definition.value)

        def encode(texts):
            parts = [[] for _ in texts]
            for found in encoded_slices(encoder, texts):
                for i, ids in found:
                    parts[i].append(ids)
            rows = []
            for p in parts:
                ids = b"".join(p) + end
                cuts = range(0, len(ids), 4 * max_tokens)
                rows.append([(k, c // 4, min(len(ids) - c, 4 * max_tokens) // 4, ids[c : c + 4 * max_tokens]) for k, c in enumerate(cuts)])
            return [_pieces_array(rows, arrow_piece)]

        return encode

    encoded = add_columns(docs.withColumnRenamed(text_col, "_text"), "_text", [StructField("_pieces", ArrayType(piece))], make)
    return encoded.select(*[c for c in encoded.columns if c != "_pieces"], F.inline("_pieces"))


def _pieces_array(rows: list[list[tuple]], kind: pa.DataType) -> pa.Array:
    flat = [x for r in rows for x in r]
    columns = list(zip(*flat)) or [[]] * 4
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(r) for r in rows]), pa.int32()), values)


def plan_packing(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats): how often to fill a sequence with documents of these lengths.

    ``counts[n]`` is the number of documents of length n, from 1 to ``capacity``.
    """
    left = counts.astype(np.int64).copy()
    width = -(-capacity // CLASSES)
    full = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    of_class = np.bincount(-(-np.arange(capacity + 1) // width), weights=left).astype(np.int64)
    of_class[: GAP_CLASSES + 1] = 0
    patterns = _patterns(of_class, len(of_class) - 1)
    repeats = np.rint(_fit_repeats(patterns, of_class)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        # All but the shortest document, which then has to be as long as the room that they leave.
        classes = patterns[k][:-1]
        n = min([int(repeats[k]), *(int(left[(c - 1) * width + 1 : c * width + 1].sum()) // classes.count(c) for c in classes)])
        for parts, times in _zipped([_taken(left, (c - 1) * width + 1, c * width, n) for c in classes]) if n > 0 else ():
            room = capacity - sum(parts)
            found = min(times, int(left[room]))
            left[room] -= found
            np.add.at(left, list(parts), times - found)
            full += [((*parts, room), found)] if found else []
    return full + _best_fit(left, capacity)


def _patterns(of_class: np.ndarray, total: int) -> list[list[int]]:
    """Descending runs of two to ``PATTERN_SIZE`` classes that occur and add up to ``total``."""
    held = np.flatnonzero(of_class[1:]) + 1
    found, begun = [], [[int(c)] for c in held]
    for _ in range(PATTERN_SIZE - 1):
        found += [[*p, total - sum(p)] for p in begun if 0 < total - sum(p) <= p[-1] and of_class[total - sum(p)]]
        begun = [[*p, int(c)] for p in begun for c in held if c <= p[-1] and sum(p) + c < total] if len(begun) < 20_000 else []
    return found


def _fit_repeats(patterns: list[list[int]], of_class: np.ndarray) -> np.ndarray:
    """Non-negative least squares by an active set: few patterns get repeats, so these are large enough to be rounded."""
    uses = np.zeros((len(of_class), len(patterns)))
    for k, p in enumerate(patterns):
        np.add.at(uses[:, k], p, 1)
    x, active = np.zeros(len(patterns)), np.zeros(len(patterns), bool)
    for _ in range(3 * len(of_class) if patterns else 0):
        gain = np.where(active, -np.inf, uses.T @ (of_class - uses @ x))
        if gain.max() < 1e-6 * max(1, of_class.max()):
            break
        active[gain.argmax()] = True
        while True:
            goal = np.zeros(len(patterns))
            goal[active] = np.linalg.lstsq(uses[:, active], of_class, rcond=None)[0]
            below = active & (goal <= 0)
            if not below.any():
                break
            # Go as far as no repeat gets negative, and drop the patterns that reach zero.
            step = (x[below] / np.maximum(x[below] - goal[below], 1e-12)).min()
            x += step * (goal - x)
            active &= x > 1e-9
            x[~active] = 0
        x = goal
    return x


def _taken(left: np.ndarray, low: int, high: int, n: int) -> list[tuple[int, int]]:
    """(length, count) of ``n`` documents taken out of ``left``, the longest first."""
    runs = []
    for length in range(high, low - 1, -1):
        if n and (k := min(n, int(left[length]))):
            left[length] -= k
            n -= k
            runs.append((length, k))
    return runs


def _zipped(slots: list[list[tuple[int, int]]]) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) for slots that are filled by runs of equal lengths."""
    ends = [np.cumsum([k for _, k in runs]) for runs in slots]
    edges = np.unique(np.concatenate(ends))
    at = [np.searchsorted(e, edges) for e in ends]
    return [(tuple(runs[a[i]][0] for runs, a in zip(slots, at)), int(n)) for i, n in enumerate(np.diff(edges, prepend=0))]


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest open sequence with room; equal sequences are handled as one."""
    room: dict[int, list[list]] = defaultdict(list)
    open_rooms: list[int] = []

    def put(free, parts, n):
        if free not in room or not room[free]:
            bisect.insort(open_rooms, free)
        room[free].append([parts, n])

    for length in np.flatnonzero(counts)[::-1].tolist():
        todo = int(counts[length])
        while todo:
            at = bisect.bisect_left(open_rooms, length)
            if at == len(open_rooms):
                each = min(capacity // length, todo)
                put(capacity - each * length, (length,) * each, todo // each)
                todo %= each
                continue
            free = open_rooms[at]
            parts, n = room[free].pop()
            if not room[free]:
                open_rooms.pop(at)
            each = min(free // length, todo)
            used = min(n, todo // each)
            if n > used:
                put(free, parts, n - used)
            put(free - each * length, parts + (length,) * each, used)
            todo -= used * each
    return [(parts, n) for groups in room.values() for parts, n in groups]


def pack(pieces: DataFrame, max_tokens: int = 4096, order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` (with a column length, from 1 to ``max_tokens``) with sequence_id and offset.

    Every row gets its own place, repeated rows too. The other columns are carried along.
    Only the histogram of lengths comes to the driver, and only the plan made from it,
    whose size depends on ``max_tokens`` alone, is broadcast.
    """
    spark = pieces.sparkSession
    counts = np.zeros(max_tokens + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    places: dict[int, list] = defaultdict(list)
    taken = np.zeros(max_tokens + 1, np.int64)
    sequence = 0
    for parts, n in plan_packing(counts, max_tokens):
        offset = 0
        for length in parts:
            places[length].append((int(taken[length]), n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    plan = spark.createDataFrame(list(places.items()), "_length long, _places array<struct<first: long, n: long, sequence: long, offset: long>>")

    # Number the rows of each length; a frequent length is numbered in several shares.
    shares = int(counts.max(initial=0)) // NUMBERED_TOGETHER + 1
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*order_by), F.lit(shares)))
    sizes = shared.groupBy(F.col("length").alias("_length"), F.col("_share").alias("_of")).count()
    before = F.sum("count").over(Window.partitionBy("_length").orderBy("_of")) - F.col("count")
    starts = sizes.select("_length", "_of", before.alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*order_by)) - 1
    numbered = (
        shared.withColumn("_number", number)
        .join(starts, (F.col("length") == F.col("_length")) & (F.col("_share") == F.col("_of")))
        .withColumn("_number", F.col("_number") + F.col("_before"))
        .drop("_length", "_of", "_share", "_before")
    )
    place = F.filter("_places", lambda p: (F.col("_number") >= p["first"]) & (F.col("_number") < p["first"] + p["n"]))[0]
    placed = numbered.join(F.broadcast(plan), F.col("length") == F.col("_length")).withColumn("_place", place)
    return placed.select(
        *pieces.columns,
        (F.col("_place.sequence") + F.col("_number") - F.col("_place.first")).alias("sequence_id"),
        F.col("_place.offset").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, cut and pack documents: ``id_col``, piece, start, length, ids_crc32, sequence_id, offset.

    ids_crc32 is the checksum of a piece's ids, so a written sequence can be verified;
    the ids themselves come from ``encode_pieces``. Null texts count as empty; null ids
    and repeated rows are packed like any other; an empty table gives an empty result.
    """
    pieces = encode_pieces(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text")), tokenizer_file, max_tokens, end_id, "_text")
    slim = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "packing-pieces")
    return pack(slim, max_tokens).withColumnRenamed("doc_id", id_col)
