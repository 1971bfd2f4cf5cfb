"""Arrow-batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Texts handled together inside one task; bounds the working memory of a Python worker.
SLICE_CHARS = 4_000_000


def add_columns(
    df: DataFrame,
    text_col: str,
    fields: list[StructField],
    make: Callable[[], Callable[[list[str | None]], list[pa.Array]]],
    slice_chars: int = SLICE_CHARS,
    keep_text: bool = False,
) -> DataFrame:
    """``df`` with the columns that ``make()`` computes from the texts, and without ``text_col`` unless ``keep_text``.

    ``make`` is called once per task; what it returns gets the texts of slices of at most
    ``slice_chars`` characters (one longer text is a slice of its own) and gives one
    array per field.
    """
    kept = [f for f in df.schema.fields if keep_text or f.name != text_col]
    names = [f.name for f in kept] + [f.name for f in fields]
    keep_at = [i for i, f in enumerate(df.schema.fields) if keep_text or f.name != text_col]
    text_at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            for start, end in slices(texts, slice_chars):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(i) for i in keep_at] + work(texts[start:end]), names)

    return df.mapInArrow(run, StructType(kept + fields))


def slices(texts: list[str | None], most: int) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring texts with about ``most`` characters in all."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if isinstance(t, str) else len(t["text"] or "") if t else 0
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
