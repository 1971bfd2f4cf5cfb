"""Language of texts by a string kernel: which character n-grams they share with landmark texts.

The kernel of two texts is the number of distinct n-grams (one to four letters long)
that both hold, divided by the root of the product of their own numbers. Kernel ridge
regression, one class against the rest, is fitted in the Nyström space of a few
landmark texts. As the kernel is a dot product of presence vectors, the fitted model
folds into one weight per n-gram and class, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from sitekpi.llm.arrow import add_columns

UNKNOWN = "und"
# N-grams are told apart by a hash of this many bits.
HASH_BITS = 20
# Letters of one text that are compared at a time: long texts are scored in windows.
WINDOW = 2048


@dataclass
class LanguageModel:
    """Classes, the feature number of each n-gram hash (0: none) and weights (feature x class)."""

    languages: list[str]
    feature: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True for each code point that is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _windows(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with 0 for anything else, the window of each place, the text of each window."""
    joined = "".join((t or "").lower() + " " for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len((t or "").lower()) + 1 for t in texts])
    codes = np.where(letters[codes], codes, 0)
    sizes = np.diff(ends, prepend=0)
    counts = -(-sizes // WINDOW)
    text_of = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
    first = np.repeat(np.cumsum(counts) - counts, sizes)
    return codes, first + place // WINDOW, text_of


def _grams(codes: np.ndarray):
    """Hashes of the n-grams that end at each place, for n from 1 to 4."""
    mixed = codes.astype(np.uint64) + np.uint64(1)
    value = np.zeros_like(mixed)
    for n in range(4):
        value = value * np.uint64(0x9E3779B97F4A7C15)
        value[n:] += mixed[: len(mixed) - n]
        yield ((value * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _presence(codes: np.ndarray, window: np.ndarray, count: int, feature: np.ndarray, width: int) -> np.ndarray:
    """One row per window: 1 for each feature that occurs in it; feature 0 is none."""
    seen = np.zeros((count, width), np.float32)
    for grams in _grams(codes):
        seen[window, feature[grams]] = 1
    seen[:, 0] = 0
    return seen


def fit(texts: list[str], languages: list[str], landmarks: int = 300, features: int = 8_000, ridge: float = 0.1) -> LanguageModel | None:
    """Fit the classifier on labelled texts; None if there are none.

    Each text counts as its windows. Features are the n-grams found in most of them.
    """
    letters = _letters()
    codes, window, text_of = _windows(texts, letters)
    if not len(text_of):
        return None
    every = np.zeros(1 << HASH_BITS, np.int32)
    for grams in _grams(codes):
        pairs = np.unique(window * (1 << HASH_BITS) + grams)
        every += np.bincount(pairs & ((1 << HASH_BITS) - 1), minlength=1 << HASH_BITS).astype(np.int32)
    common = np.argsort(-every, kind="stable")[:features]
    common = common[every[common] > 1]
    feature = np.zeros(1 << HASH_BITS, np.int16)
    feature[common] = np.arange(1, len(common) + 1)
    seen = _presence(codes, window, len(text_of), feature, len(common) + 1)
    seen /= np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))
    names = sorted(set(languages))
    target = (np.array(languages)[text_of][:, None] == np.array(names)[None, :]).astype(np.float64)
    marks = seen[np.linspace(0, len(seen) - 1, min(landmarks, len(seen))).astype(int)]
    # Nyström: coordinates in which the landmarks' own kernel is the identity.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    usable = values > 1e-6 * values.max(initial=0)
    basis = marks.T.astype(np.float64) @ (vectors[:, usable] / np.sqrt(values[usable]))
    space = seen @ basis
    inner = space.T @ space + ridge * np.eye(space.shape[1])
    return LanguageModel(names, feature, (basis @ np.linalg.solve(inner, space.T @ target)).astype(np.float32))


def fit_on_sample(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 250, max_chars: int = 20_000) -> LanguageModel | None:
    """Fit on about ``per_language`` different texts of each language, with at most ``max_chars`` characters of each.

    Texts are chosen by a hash of the text, so the choice is the same in every run and
    copies of one text count once. Of a longer text, windows spread evenly over it are
    used. Null texts and labels are left out.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL AND text != ''")
    counts = usable.select("lang", F.xxhash64("text").alias("_hash")).distinct().groupBy("lang").count()
    # The share of a language's texts to take, as a bound on the hash's 2**32 values.
    share = counts.select("lang", F.least(F.lit(1.0), F.lit(float(per_language)) / F.col("count")).alias("share"))
    chosen = usable.join(F.broadcast(share), "lang").where(F.crc32(F.encode("text", "UTF-8")) < F.col("share") * (1 << 32))
    windows = max(1, max_chars // WINDOW)
    spare = F.length("text") - WINDOW
    # With the space between them, pieces are as long as the windows that texts are compared in.
    pieces = [F.substring("text", F.floor(spare * i / max(1, windows - 1)).cast("int") + 1, F.lit(WINDOW - 1)) for i in range(windows)]
    used = F.when(F.length("text") <= max_chars, F.col("text")).otherwise(F.concat_ws(" ", *pieces))
    rows = chosen.select(used.alias("text"), "lang").distinct().orderBy("lang", "text").collect()
    return fit([r.text for r in rows], [r.lang for r in rows])


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) in place of ``text_col``.

    Every window of a text counts by its number of letters. A text that is null or has
    no letters, or any text without a model, gets ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        fitted, letters = shared.value, _letters()

        def predict(texts):
            codes, window, text_of = _windows(texts, letters)
            weight = np.bincount(window, weights=codes > 0, minlength=len(text_of))
            if fitted is None:
                return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts))]
            scores = np.zeros((len(texts), len(fitted.languages)))
            total = np.zeros(len(texts))
            np.add.at(total, text_of, weight)
            for low in range(0, len(text_of), 1024):
                high = min(low + 1024, len(text_of))
                a, b = np.searchsorted(window, [low, high])
                seen = _presence(codes[a:b], window[a:b] - low, high - low, fitted.feature, len(fitted.weights))
                got = seen @ fitted.weights / np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))
                np.add.at(scores, text_of[low:high], got * weight[low:high, None])
            best = scores.argmax(axis=1)
            top = scores[np.arange(len(texts)), best] / np.maximum(total, 1)
            names = [fitted.languages[b] if n else UNKNOWN for b, n in zip(best, total)]
            return [pa.array(names, pa.string()), pa.array(np.where(total > 0, np.clip(top, 0, 1), 0.0))]

        return predict

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return add_columns(docs, text_col, fields, make, slice_chars=1_000_000)
