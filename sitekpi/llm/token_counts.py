"""Token counts of texts without keeping any token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from sitekpi.llm.arrow import add_columns
from sitekpi.llm.tokenizing import encoded_slices, piece_encoder, read_definition


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """Per row: ``id_col``, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Texts go through the tokenizer in Arrow batches, regrouped into slices of similar
    size; long texts are cut at places that no token crosses. Only lengths come back.
    A null or empty text has 0 bytes and tokens. Repeated rows, null ids and an empty
    table are kept as they are; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_file))

    def make():
        encoder = piece_encoder(definition.value, lengths_only=True)

        def count(texts):
            counts = [0] * len(texts)
            for part in encoded_slices(encoder, texts):
                for i, n in part:
                    counts[i] += n
            return [pa.array(counts, pa.int64())]

        return count

    rows = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("_text"))
    counted = add_columns(rows, "_text", [StructField("n_tokens", LongType())], make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
