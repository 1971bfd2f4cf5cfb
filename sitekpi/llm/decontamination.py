"""Search of training text for benchmark items: a BM25 index over the items, asked with every passage.

Each document is read in overlapping passages long enough to hold any item. An item's
score is the BM25 weight of its words that the passage holds, as a share of the weight
of all its words. An item's lighter words, which together stay well below the threshold,
have no postings; their sum is kept instead. The postings of the heavier words are in order
of the items and cut into blocks that know their largest weight. As with block-max WAND, a
passage first adds up these maxima, and blocks of items that can't reach the threshold are
skipped without reading their postings. The others are read, and an item is scored in full
only where its own bound reaches the threshold. What is found is verified by the share of
the item's word sequences that the passage holds. All passages of a batch are asked at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from sitekpi.llm.arrow import add_columns, unused_name
from sitekpi.session import materialize

# BM25: saturation of repeated words and weight of an item's length.
K1, B = 1.2, 0.75
SHINGLE = 5
# Share of the threshold that an item's block of lighter words may reach together.
LIGHT_SHARE = 0.6
# Neighbouring items whose postings of a word form one block.
BLOCK_ITEMS = 8
# More than what bounds can lose by rounding.
ROUNDING = 1e-9
# Characters of benchmark text in one index; a larger benchmark is searched index by index.
INDEX_CHARS = 32_000_000


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Distinct runs of ``SHINGLE`` words; with fewer words, the whole sequence."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def item_words(question: str | None, answer: str | None) -> list[str]:
    return ((question or "") + " " + (answer or "")).lower().split()


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of these sizes, one range after the other."""
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class Totals:
    """What BM25 needs to know of the whole benchmark: number of items, their mean and largest length in words, and how many hold each word."""

    items: int
    mean: float
    longest: int
    holding: dict[str, int]


class ItemIndex:
    """Postings of the heavier words of each item, and what verification needs."""

    def __init__(self, items: list[tuple], threshold: float, totals: Totals):
        words = [item_words(q, a) for _, q, a in items]
        self.ids = [i for i, _, _ in items]
        self.parts = [[s for s in (shingles((x or "").lower().split()) for x in (q, a)) if s] for _, q, a in items]
        self.threshold = threshold
        self.span = totals.longest or 1
        df, mean = totals.holding, totals.mean or 1
        self.weights, self.vocabulary = [], {}
        heavy: dict[int, list[tuple[int, float]]] = {}
        self.light_sum = np.zeros(len(items))
        for item, x in enumerate(words):
            norm = K1 * (1 - B + B * len(x) / mean)
            raw = {w: np.log(1 + (totals.items - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in Counter(x).items()}
            total = sum(raw.values())
            self.weights.append({w: v / total for w, v in raw.items()})
            for w, v in sorted(self.weights[-1].items(), key=lambda p: (p[1], p[0])):
                if self.light_sum[item] + v < LIGHT_SHARE * threshold:
                    self.light_sum[item] += v
                else:
                    heavy.setdefault(self.vocabulary.setdefault(w, len(self.vocabulary)), []).append((item, v))
        counts = [len(heavy[t]) for t in range(len(heavy))]
        self.first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        flat = [p for t in range(len(heavy)) for p in heavy[t]]
        self.items = np.array([i for i, _ in flat], np.int64)
        self.values = np.array([v for _, v in flat])
        # Blocks in the order of the postings: where each begins, its items' place and its largest weight.
        place = self.items // BLOCK_ITEMS
        begins = np.flatnonzero(np.diff(np.repeat(np.arange(len(heavy)), counts) * (len(items) + 1) + place, prepend=-1))
        self.block_first = np.append(begins, len(self.items))
        self.block_place = place[begins]
        self.block_max = np.maximum.reduceat(self.values, begins) if len(begins) else self.values
        self.first_block = np.searchsorted(begins, self.first)
        self.light_max = np.array([self.light_sum[i : i + BLOCK_ITEMS].max() for i in range(0, len(items), BLOCK_ITEMS)])

    def open_blocks(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, block) of the blocks that can hold an item to be found, for passages and the words in them."""
        sizes = self.first_block[term + 1] - self.first_block[term]
        block, passage = _ranges(self.first_block[term], sizes), np.repeat(passage, sizes)
        places, where = np.unique(passage * len(self.light_max) + self.block_place[block], return_inverse=True)
        bound = np.bincount(where, weights=self.block_max[block]) + self.light_max[places % len(self.light_max)]
        reach = (bound >= self.threshold - ROUNDING)[where]
        return passage[reach], block[reach]

    def search(self, documents: list[list[str]]) -> list[tuple[int, int, float, float]]:
        """(document, item, score, overlap) of every item found."""
        sizes = np.array([len(d) for d in documents], np.int64)
        # Documents start at multiples of the span, two spans apart, so no passage holds words of two.
        starts = np.concatenate([[0], np.cumsum((-(-sizes // self.span) + 2) * self.span)])[:-1] + self.span
        terms = np.fromiter(map(self.vocabulary.get, chain.from_iterable(documents), repeat(-1)), np.int64, int(sizes.sum()))
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return []
        place = at + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)[at]
        passage = np.concatenate([place // self.span, place // self.span - 1])
        keys = np.unique(passage * len(self.first) + np.tile(terms[at], 2))
        passage, block = self.open_blocks(keys // len(self.first), keys % len(self.first))
        counts = self.block_first[block + 1] - self.block_first[block]
        posting = _ranges(self.block_first[block], counts)
        pairs, where = np.unique(np.repeat(passage, counts) * len(self.ids) + self.items[posting], return_inverse=True)
        bound = np.bincount(where, weights=self.values[posting]) + self.light_sum[pairs % len(self.ids)]
        found = []
        for pair in pairs[bound >= self.threshold - ROUNDING].tolist():
            start, item = divmod(pair, len(self.ids))
            doc = int(np.searchsorted(starts, (start + 1) * self.span, side="right")) - 1
            low = start * self.span - int(starts[doc])
            words = documents[doc][max(0, low) : low + 2 * self.span]
            held = set(words)
            score = sum(v for w, v in self.weights[item].items() if w in held)
            if score >= self.threshold:
                there = shingles(words) | {tuple(words[i : i + len(s)]) for p in self.parts[item] for s in p if len(s) < SHINGLE for i in range(len(words))}
                found.append((doc, item, score, min(len(p & there) / len(p) for p in self.parts[item])))
        return found


def _indexes(items: DataFrame, item_col: str, question_col: str, answer_col: str | None, threshold: float) -> Iterator[ItemIndex]:
    """Indexes that together hold all items with a word, each made when it is asked for."""
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    wanted = items.select(F.col(item_col).alias("item"), F.col(question_col).alias("question"), answer.alias("answer"))
    wanted = wanted.where(F.trim(F.concat_ws(" ", "question", "answer")) != "")
    size = wanted.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    shares = size // INDEX_CHARS + 1
    wanted = wanted.withColumn("share", F.pmod(F.xxhash64("question", "answer"), F.lit(shares)))
    totals = _totals(wanted)
    for share in range(shares):
        part = wanted.where(F.col("share") == share).drop("share").orderBy("item", "question", "answer")
        yield ItemIndex([tuple(r) for r in part.collect()], threshold, totals(share))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    threshold: float = 0.5,
    min_overlap: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item that it holds: ``id_col``, ``item_col``, score, overlap.

    An item is found where a passage reaches ``threshold`` of its BM25 weight and holds at
    least ``min_overlap`` of its five-word sequences, for question and answer each. Words
    are compared in lower case. Empty items are never found; null texts hold nothing;
    rows that repeat an id count as one document; a null id is an id like any other.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = items.schema[item_col].dataType
    found = [
        _searched(rows, "_text", "_leaks", index, min_overlap).select("_id", F.inline("_leaks"))
        for index in _indexes(items, item_col, question_col, answer_col, threshold)
    ]
    leaks = reduce(DataFrame.unionByName, found)
    best = leaks.groupBy("_id", "item").agg(F.max("score").alias("score"), F.max("overlap").alias("overlap"))
    return best.select(F.col("_id").alias(id_col), F.col("item").cast(kind).alias(item_col), "score", "overlap")


def drop_leaking(docs: DataFrame, items: DataFrame, text_col: str = "text", min_overlap: float = 0.8, **index) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, as ``find_leaks`` finds them; every row is judged by its own text."""
    kept, leaks = docs, unused_name(docs, "_leaks")
    for part in _indexes(items, **{"item_col": "item_id", "question_col": "text", "answer_col": None, "threshold": 0.5} | index):
        kept = _searched(kept, text_col, leaks, part, min_overlap, keep_text=True).where(F.size(leaks) == 0).drop(leaks)
    return kept


def _totals(wanted: DataFrame) -> Callable[[int], Totals]:
    """For each share of the items: totals of all items, with the counts of the words that the share has."""

    def make():
        def split(texts):
            words = [item_words(t, None) for t in texts]
            return [pa.array([len(x) for x in words], pa.int64()), pa.array([sorted(set(x)) for x in words], pa.list_(pa.string()))]

        return split

    fields = [StructField("n_words", LongType()), StructField("words", ArrayType(StringType()))]
    texts = wanted.select("share", F.concat_ws(" ", "question", "answer").alias("_text"))
    items = materialize(add_columns(texts, "_text", fields, make), "benchmark-words")
    n, total, longest = items.agg(F.count("*"), F.sum("n_words"), F.max("n_words")).first()
    counts = items.select("share", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.collect_set("share").alias("shares"))
    counts = materialize(counts, "benchmark-word-counts")

    def of_share(share: int) -> Totals:
        held = counts.where(F.array_contains("shares", F.lit(share).cast("long"))).select("word", "n").collect()
        return Totals(n, (total or 0) / max(1, n), longest or 0, {r.word: r.n for r in held})

    return of_share


def _searched(rows: DataFrame, text_col: str, name: str, index: ItemIndex, min_overlap: float, keep_text: bool = False) -> DataFrame:
    """``rows`` with the column ``name``: item (as text), score and overlap of everything that the index finds in them."""
    shared = rows.sparkSession.sparkContext.broadcast(index)
    leak = StructType([StructField("item", StringType()), StructField("score", DoubleType()), StructField("overlap", DoubleType())])
    arrow_leak = pa.struct([("item", pa.string()), ("score", pa.float64()), ("overlap", pa.float64())])

    def make():
        def search(texts):
            found = [[] for _ in texts]
            for doc, item, score, overlap in shared.value.search([(t or "").lower().split() for t in texts]):
                if overlap >= min_overlap:
                    name = shared.value.ids[item]
                    found[doc].append({"item": None if name is None else str(name), "score": score, "overlap": overlap})
            return [pa.array(found, pa.list_(arrow_leak))]

        return search

    return add_columns(rows, text_col, [StructField(name, ArrayType(leak))], make, keep_text=keep_text)
