"""Near-duplicate documents by the Jaccard similarity of their five-word shingles, without missing a link.

Two sets with a similarity of at least t differ in at most (1 - t) / (1 + t) of their
joint size. Each set's tokens are dealt to twice as many parts as may differ, and the tokens
of a part are XORed into one word of a parity sketch. A differing token changes one word, so
the number of different words never exceeds the number of different tokens, and two
similar sets agree in a known number of words. Sketches are therefore joined word by word,
separately for bands of similar set sizes, and what meets is verified on the sets.

As several words must agree, one that is missing from a set's most frequent words is among
them, so those are left out of the join: a set shares too few words, or meets its partners
under a rare one. Texts that have a long passage in common, but little else, thus don't meet.

Work is saved in three more places. Equal sets are joined as one. Before sketches are made,
sets that can have no partner are set aside by their smallest shingle hashes: similar sets
have most hashes in common, so the smallest common ones stand near the start of both. And
texts that are known to be connected need no further links between them: each set is first
compared with one other per word, and what stays unconnected is compared in blocks of whole
sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from sitekpi.llm.arrow import add_columns
from sitekpi.llm.components import connected_components
from sitekpi.llm.rolling import BASE, mixed, shingle_hashes, word_hashes
from sitekpi.session import materialize

# Similarity in percent from which two texts are linked.
SIMILAR = 80
# One in this many shingles of a set must be found at the start of a partner.
SHARED = 10
# Largest size in a band over its smallest.
BAND = 1.25
# Parts per token that may differ.
PARTS = 2
# Further ways to deal tokens to parts, for sets that leave too many parts empty.
RETRIES = 4
# Numbers for a size band and a way to deal; a power of two.
DEALS = 1024
# Tokens of the sets that a task compares with as many others.
TILE = 1_000_000


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return shingle_hashes(word_hashes(text)) if text else np.zeros(0, np.uint64)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Signed 64-bit integer lists from unsigned arrays."""
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(a) for a in arrays]), pa.int32()), pa.array(_signed(flat)))


def start_length(size: int) -> int:
    """How many of its smallest tokens a set of this size is looked up by.

    At most a fifth of them are missing in a similar set, so the start holds the
    ``size // SHARED + 1`` smallest tokens that the two have in common.
    """
    return size * (100 - SIMILAR) // 100 + size // SHARED + 1


def bands(size: int) -> list[int]:
    """Numbers of the size bands in which a set of this size can have a partner of its own size or larger."""
    first, last = (int(np.log(x) / np.log(BAND) + 1e-9) for x in (size, size * 100 / SIMILAR))
    return list(range(first, last + 1))


def sketch_words(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which the set meets every similar one, and how many of them it shares at least.

    A key is a hash of part and parity word whose lowest bits tell the deal (a size band and
    a way to deal tokens to parts). The second array has one number for each deal, holding
    the deal in the same bits and above them the number of its keys that a similar set of
    that band has too.
    """
    found, shared = [], []
    for band in bands(len(tokens)) if len(tokens) else ():
        largest = int(BAND ** (band + 1) + 1e-6)
        differing = 2 * largest * (100 - SIMILAR) // (100 + SIMILAR)
        if not differing:
            continue  # only equal sets are similar
        parts = PARTS * differing + 2
        for turn in range(RETRIES + 1):
            deal = np.uint64((band * (RETRIES + 1) + turn) % DEALS)
            dealt = mixed(tokens + np.uint64(turn + 1))
            part = (dealt >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            used, first = np.unique(part[order], return_index=True)
            words = np.bitwise_xor.reduceat(mixed(dealt[order] * np.uint64(BASE)), first)
            found.append(_marked(words * np.uint64(BASE) + used, deal))
            # At most ``differing`` of the used parts have other words in a similar set.
            shared.append(max(1, len(used) - differing) * DEALS + int(deal))
            if len(used) > differing:
                break
        else:
            found.append(_marked(np.setdiff1d(np.arange(parts, dtype=np.uint64), used), deal))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.unique(np.concatenate(found)), np.array(shared, np.uint64)


def _marked(values: np.ndarray, deal: np.uint64) -> np.ndarray:
    return mixed(values + (deal << np.uint64(32))) & ~np.uint64(DEALS - 1) | deal


def _summaries(docs: DataFrame) -> DataFrame:
    """Per row: _id, _of, n_shingles, _set (hash of the whole set; null if empty) and _start (its smallest tokens)."""

    def make():
        def summarize(texts):
            sets = [shingle_set(t) for t in texts]
            keys = [int(_signed(mixed(np.array([np.bitwise_xor.reduce(mixed(s)) + np.uint64(len(s))], np.uint64)))[0]) if len(s) else None for s in sets]
            return [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), _lists([s[: start_length(len(s))] for s in sets])]

        return summarize

    fields = [StructField("n_shingles", LongType()), StructField("_set", LongType()), StructField("_start", ArrayType(LongType()))]
    return add_columns(docs, "_text", fields, make)


def _promising(sets: DataFrame) -> DataFrame:
    """Rows of ``sets`` whose starts have enough tokens in common with other starts; no set with a partner is left out.

    The smaller of two similar sets has at least four fifths of the larger one's size, and
    both starts hold as many common tokens as its size asks for.
    """
    tokens = sets.select("_set", F.explode("_start").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    found = tokens.join(shared, "token").groupBy("_set").agg(F.count("*").alias("_found"))
    smallest = F.ceil(F.col("n_shingles") * SIMILAR / 100)
    return sets.join(found, "_set").where(F.col("_found") >= F.floor(smallest / SHARED) + 1).select(*sets.columns)


def _meetings(sketched: DataFrame) -> DataFrame:
    """(word, _set, _first): sets under words that similar ones share, and the smallest set of each word.

    Of the words that a set shares with others in one deal, the most frequent are left
    out: one fewer than it shares with every similar set.
    """
    words = sketched.select("_set", F.explode("_words").alias("word"))
    frequent = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    found = words.join(frequent, "word").groupBy("_set").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("_found"))

    def rarest(deal):
        of_deal = F.filter("_found", lambda w: w["word"].bitwiseAND(DEALS - 1) == deal.bitwiseAND(DEALS - 1))
        return F.slice(of_deal, 1, F.greatest(F.lit(0), F.size(of_deal) + 1 - F.shiftright(deal, DEALS.bit_length() - 1).cast("int")))

    chosen = found.join(sketched.select("_set", "_shared"), "_set").select("_set", F.explode(F.flatten(F.transform("_shared", rarest))).alias("_key"))
    keys = materialize(chosen.select("_set", "_key.word"), "sketch-keys")
    # Similar sets meet under many of their words: of the words with the same sets, one is enough.
    groups = keys.groupBy("word").agg(F.min("_set").alias("_first"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("_set")).alias("_members"))
    meets = groups.where("n > 1").groupBy("_members", "n", "_first").agg(F.min("word").alias("word")).select("word", "_first")
    return materialize(keys.join(meets, "word"), "sketch-groups")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar."""
    left = sets.select(F.col("_set").alias("a"), F.col("_tokens").alias("_left"))
    right = sets.select(F.col("_set").alias("b"), F.col("_tokens").alias("_right"))
    both = pairs.join(right, "b").join(left, "a").withColumn("_common", F.size(F.array_intersect("_left", "_right")))
    union = F.size("_left") + F.size("_right") - F.col("_common")
    return both.where(100 * F.col("_common") >= SIMILAR * union).select("a", "b")


def _unsettled(met: DataFrame, links: DataFrame) -> DataFrame:
    """(word, _set, _root) of the words whose sets are not all connected yet."""
    roots = connected_components(links)
    placed = met.select("word", "_set").join(roots, F.col("_set") == F.col("node"), "left").select("word", "_set", F.coalesce("root", "_set").alias("_root"))
    groups = placed.groupBy("word").agg(F.min("_root").alias("_low"), F.max("_root").alias("_high")).where("_low != _high")
    return materialize(placed.join(groups.select("word"), "word"), "open-groups")


def similar_in_tile(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) between queries and other sets that connect all similar ones of different roots.

    ``rows`` has _set, _root, _tokens and query; no link is given that others already imply.
    """
    asked, held = rows[rows["query"]], rows[~rows["query"]]
    sizes = held["_tokens"].map(len).to_numpy()
    tokens = np.concatenate([*held["_tokens"], np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], np.repeat(np.arange(len(held)), sizes)[order]
    sets, roots = held["_set"].to_numpy(), held["_root"].to_numpy()
    above: dict[int, int] = {}

    def top(root: int) -> int:
        while root in above:
            root = above[root]
        return root

    links = []
    for a, root, own in zip(asked["_set"], asked["_root"], asked["_tokens"]):
        start, end = np.searchsorted(tokens, own), np.searchsorted(tokens, own, "right")
        counts = end - start
        places = np.arange(counts.sum()) + np.repeat(start - np.cumsum(counts) + counts, counts)
        common = np.bincount(owners[places], minlength=len(held))
        similar = np.flatnonzero((100 * common >= SIMILAR * (sizes + len(own) - common)) & (roots != root))
        for other, at in zip(*np.unique(roots[similar], return_index=True)):
            low, high = sorted((top(root), top(int(other))))
            if low != high:
                above[high] = low
                links.append((a, int(sets[similar[at]])))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _linked_in_blocks(met: DataFrame, tokens: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets that share a word in ``met`` (word, _set, _root).

    Each set belongs to the class of its most frequent word. Two classes that occur under one
    word are compared as a whole, once, however many words their sets share: the sets of the
    smaller class are queries to the larger. Both sides are cut into blocks of about TILE tokens.
    """
    frequent = met.groupBy("word").agg(F.count("*").alias("n"))
    homes = met.join(frequent, "word").groupBy("_set", "_root").agg(F.max(F.struct("n", "word"))["word"].alias("home"))
    homes = materialize(homes.join(tokens.select("_set", F.size("_tokens").alias("size")), "_set"), "set-classes")
    weights = homes.groupBy("home").agg(F.sum("size").alias("held"))
    seen = met.join(homes.select("_set", "home"), "_set").select("word", "home").distinct().join(weights, "home")
    one, other = (seen.select("word", F.struct("held", "home").alias(side)) for side in ("_large", "_small"))
    pairs = one.join(other, "word").where("_large >= _small").select("_large.held", F.col("_large.home").alias("of"), F.col("_small.home").alias("home")).distinct()
    queries = materialize(pairs.join(homes, "home").select("of", "held", "_set", "_root", "size"), "set-queries")

    def blocks(total):
        return F.ceil(F.col(total) / TILE).cast("int")

    def block(total):
        return F.pmod(F.hash("_set"), blocks(total))

    def each(total):
        return F.explode(F.sequence(F.lit(0), blocks(total) - 1))

    shares = queries.groupBy("of").agg(F.first("held").alias("held"), F.sum("size").alias("asked"))
    held = homes.withColumnRenamed("home", "of").join(shares, "of").select("of", "_set", "_root", F.lit(False).alias("query"), block("held").alias("row"), each("asked").alias("column"))
    asked = queries.join(shares.select("of", "asked"), "of").select("of", "_set", "_root", F.lit(True).alias("query"), each("held").alias("row"), block("asked").alias("column"))
    tiles = held.unionByName(asked).join(tokens, "_set")
    return tiles.groupBy("of", "row", "column").applyInPandas(similar_in_tile, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, n_shingles and component_id, the smallest id reachable over links.

    Words are runs of other than ASCII white space, with A-Z in lower case. A text with
    fewer than five words has one shingle, its whole sequence; a null or blank text has
    none and is linked with nothing. Rows with equal sets are linked, so repeated rows
    are. Ids take no part in the comparison: they can be shared or null. A row with a null
    id gets the smallest id of its group.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_of"), F.col(text_col).alias("_text"))
    summaries = materialize(_summaries(rows), "shingle-starts")
    sets = summaries.where("_set IS NOT NULL").groupBy("_set").agg(
        F.min("_id").alias("_least"), F.min("_of").alias("_of"), F.first("n_shingles").alias("n_shingles"), F.first("_start").alias("_start")
    )
    promising = materialize(_promising(sets).select("_set", "_of"), "shingle-candidates")

    def make():
        def sketch(texts):
            tokens = [shingle_set(t) for t in texts]
            words, shared = zip(*(sketch_words(t) for t in tokens))
            return [_lists(tokens), _lists(list(words)), _lists(list(shared))]

        return sketch

    fields = [StructField("_tokens", ArrayType(LongType())), StructField("_words", ArrayType(LongType())), StructField("_shared", ArrayType(LongType()))]
    # One text for each set, however many rows hold it: the words of a set must count once.
    texts = rows.select("_of", "_text").dropDuplicates(["_of"]).join(promising, "_of").select("_set", "_text")
    sketched = materialize(add_columns(texts, "_text", fields, make), "parity-sketches")
    tokens = sketched.select("_set", "_tokens")
    met = _meetings(sketched)

    # Every set against one of those it meets, then what is still unconnected.
    stars = met.where("_set != _first").select(F.col("_first").alias("a"), F.col("_set").alias("b")).distinct()
    links = materialize(_verified(stars, tokens), "similar-sets")
    links = materialize(links.unionByName(_linked_in_blocks(_unsettled(met, links), tokens)), "similar-sets")

    groups = connected_components(links)
    least = sets.select("_set", "_least").join(groups, F.col("_set") == F.col("node"), "left").withColumn("_root", F.coalesce("root", "_set"))
    smallest = least.groupBy("_root").agg(F.min("_least").alias("_component"))
    classes = least.select("_set", "_root").join(smallest, "_root").select(F.col("_set").alias("_key"), "_component")
    joined = summaries.select("_id", "n_shingles", "_set").join(classes, F.col("_set") == F.col("_key"), "left")
    return joined.select(F.col("_id").alias(id_col), "n_shingles", F.coalesce("_component", "_id").alias("component_id"))
