"""Removal of lines that many documents share, with line counts kept in levelled sorted runs.

Documents arrive in batches. Each batch is joined to the runs written so far, lines
already known to be frequent need no more counting, and the counts of the others are
added as a new run, partitioned and sorted by line hash once, so that no old run is shuffled again. Once a level holds ``FANOUT`` runs they are
merged into one run of the next level, so a line is rewritten only a few times however
many batches arrive.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from sitekpi.llm.arrow import add_columns
from sitekpi.session import materialize, materialize_by_key

FANOUT = 4


def _key(line: bytes) -> int:
    """Signed 64-bit hash of a line without outer ASCII white space and with A-Z in lower case; 0 if nothing is left."""
    key = line.strip().lower()
    return xxhash.xxh3_64_intdigest(key) - (1 << 63) if key else 0


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def line_keys(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with _keys, the distinct hashes of a text's non-blank lines, in place of ``text_col``."""

    def make():
        return lambda texts: [pa.array([list({_key(x) for x in _lines(t)} - {0}) for t in texts], pa.list_(pa.int64()))]

    return add_columns(docs, text_col, [StructField("_keys", ArrayType(LongType()))], make)


class LineRuns:
    """Runs of (key, n_docs) in the shared folder, by level, each dealt out and sorted by key when it is written."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.levels: list[list[tuple[DataFrame, DataFrame]]] = [[]]
        self.found: list[DataFrame] = []

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, each once."""
        return reduce(DataFrame.unionByName, self.found)

    def counted(self, keys: DataFrame) -> DataFrame:
        """(key, n_docs, frequent) for a batch with one row per document and key, without the keys that were frequent before.

        The batch is joined to the runs one by one; none of them is shuffled for it.
        """
        new = keys.groupBy("key").agg(F.count("*").alias("n_docs")).withColumn("_before", F.lit(0).cast("long"))
        for run, _ in (r for level in self.levels for r in level):
            old = run.select(F.col("key").alias("_key"), F.col("n_docs").alias("_n"))
            new = new.join(old, F.col("key") == F.col("_key"), "left").select("key", "n_docs", (F.col("_before") + F.coalesce("_n", F.lit(0))).alias("_before"))
        return new.where(F.col("_before") < self.min_docs).select("key", "n_docs", (F.col("_before") + F.col("n_docs") >= self.min_docs).alias("frequent"))

    def add(self, keys: DataFrame) -> None:
        """Count a batch, write it as a run, and merge full levels."""
        run = materialize_by_key(self.counted(keys), "line-run", "key")
        self.found.append(run[1].where("frequent").select("key"))
        self.levels[0].append(run)
        for i, level in enumerate(self.levels):
            if len(level) >= FANOUT:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                merged = reduce(DataFrame.unionByName, [plain.select("key", "n_docs") for _, plain in level]).groupBy("key").agg(F.sum("n_docs").alias("n_docs"))
                self.levels[i + 1].append(materialize_by_key(merged, "line-run", "key"))
                self.levels[i] = []


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, text_col: str = "text", batches: int = 4, counts: tuple[str, str] | None = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents, with n_lines and n_dropped.

    Every row is a document of its own, whatever its other columns hold. Lines are compared
    without outer white space and with A-Z in lower case; blank lines always stay. n_lines
    counts a text's lines before dropping; ``counts`` gives both columns other names, or
    leaves them out if None. A null text is one empty line and comes back empty; an empty
    table gives an empty result. Other columns are carried along.
    """
    names = docs.columns
    # What a text loses depends on the text alone, so its hash and length lead to it; copies share one entry.
    of = F.struct(F.xxhash64(text_col), F.octet_length(text_col))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names if c != text_col]).alias("_row"), of.alias("_of"), F.col(text_col).alias("_text"))
    runs = LineRuns(min_docs)
    keys = materialize(line_keys(rows.select("_of", "_text"), "_text").select("_of", F.explode("_keys").alias("key")), "line-keys")
    for batch in range(batches):
        runs.add(keys.where(F.pmod(F.xxhash64("_of"), F.lit(batches)) == batch))

    drops = keys.join(runs.frequent(), "key").groupBy(F.col("_of").alias("_for")).agg(F.collect_set("key").alias("_drop"))
    found = rows.join(drops, F.col("_of") == F.col("_for"), "left").select("_row", F.struct(F.col("_text").alias("text"), F.col("_drop").alias("drop")).alias("_text"))

    def make():
        def clean(rows):
            texts, before, after = [], [], []
            for row in rows:
                lines = _lines(row["text"])
                drop = set(row["drop"] or ())
                kept = [x for x in lines if _key(x) not in drop] if drop else lines
                texts.append(b"\n".join(kept).decode("utf-8", "surrogatepass"))
                before.append(len(lines))
                after.append(len(lines) - len(kept))
            return [pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(after, pa.int64())]

        return clean

    fields = [StructField("_clean", StringType()), StructField("_n_lines", LongType()), StructField("_n_dropped", LongType())]
    cleaned = add_columns(found, "_text", fields, make)
    columns = [F.col("_clean").alias(c) if c == text_col else F.col(f"_row.`{c}`").alias(c) for c in names]
    return cleaned.select(*columns, *[F.col(c).alias(name) for c, name in zip(("_n_lines", "_n_dropped"), counts or ())])
