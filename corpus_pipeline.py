"""Preparation of a document table for training: five stages, each a (name, function) in STAGES.

A function takes (spark, docs, data_dir) and returns a DataFrame; what it returns is written
as Parquet and read again as the next one's docs. All but the last return the columns of
documents. A stage first removes the working tables of the one before, so its result has to
be written by then.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitekpi.llm import decontamination, line_dedup, ngram_join, packing, quality_rules
from sitekpi.llm.arrow import unused_name
from sitekpi.llm.queries import tokenizer_file
from sitekpi.session import materialize, recorded_tables, remove_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left: list[str] = []  # working tables of the last stage


def _tidy(stage: Stage) -> Stage:
    """``stage``, after removing what the last one left, unless ``docs`` still reads from it."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if _left and not any(path.rsplit("/", 1)[1] in file for file in docs.inputFiles() for path in _left):
            remove_tables(spark, _left)
        with recorded_tables() as made:
            result = stage(spark, docs, data_dir)
        _left.extend(made)
        return result

    return run_stage


@_tidy
def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = docs.select(F.struct("*").alias("_row"), "text", "lang", "source")
    return quality_rules.judge_quality(rows, id_col="_row").where("kept").select("_row.*")


@_tidy
def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; n_chars follows the text."""
    cleaned = line_dedup.drop_repeated_lines(docs, counts=None)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@_tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    # Ids can be missing or shared, so each row gets a key of its own. It is written, so it stays the same.
    row = unused_name(docs, "_row")
    keyed = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = ngram_join.near_duplicates(keyed.select(place.alias("place"), "text"), id_col="place")
    copies = groups.where("place.row != component_id.row").select(F.col("place.row").alias(row))
    return keyed.join(copies, row, "left_anti").drop(row)


@_tidy
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


@_tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in 4096-token training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("ngram_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before: list[str] = []
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        with recorded_tables() as written:
            docs = materialize(result, name)
        remove_tables(spark, before)
        before = written
    remove_tables(spark, _left)
    return docs
