"""The operators applied to whole tables: one function per query, (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitekpi.llm import decontamination, language_id, line_dedup, ngram_join, packing, page_text, quality_rules, repeats, source_mix, token_counts, url_filter

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of those with an id is kept out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = language_id.fit_on_sample(docs.where("NOT held_out"))
    return language_id.predict_language(docs.drop("lang"), model)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a 512-token window."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in pieces of at most 4096 tokens, packed into as few sequences as possible."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after dropping those that ten or more documents share."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(_table(spark, data_dir, "pages"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the address of every web page."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes from every document, with sources weighing 5, 2 and 1 in turn."""
    docs = _table(spark, data_dir, "documents")
    names = sorted((r[0] for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    mix = source_mix.mix_sources(docs, {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(names)})
    part = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size") + part).alias("taken"))
