"""Stages of the corpus preparation on made-up documents whose ids are missing or shared."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}x" for _ in range(words))


def left(spark, stage, rows, data_dir=""):
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)
    kept = stage(spark, docs, data_dir)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_one_bad_document_takes_no_others_with_it(spark, tmp_path):
    good = [(None, made_up(1)), (None, made_up(2)), (7, made_up(3)), (8, made_up(4))]
    assert left(spark, corpus_pipeline.drop_low_quality, [*good, (None, "too short"), (7, "short too")]) == sorted(good, key=str)
    item = made_up(5, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaks = [(None, made_up(6) + " " + item), (7, item + " " + made_up(7))]
    assert left(spark, corpus_pipeline.drop_benchmark_leaks, [*good, *leaks], str(tmp_path)) == sorted(good, key=str)


def test_copies_without_an_id_of_their_own_are_dropped(spark):
    a, b, c = made_up(1), made_up(2), made_up(3)
    rows = [(None, a), (None, a), (4, b), (4, b), (None, c), (9, c + " more"), (6, c), (4, made_up(4))]
    assert left(spark, corpus_pipeline.drop_near_duplicates, rows) == sorted([(None, a), (4, b), (6, c), (4, made_up(4))], key=str)


def test_shared_lines_count_in_documents_without_an_id(spark):
    rows = [(None, made_up(i) + "\nA line of all") for i in range(12)]
    assert left(spark, corpus_pipeline.drop_shared_lines, rows) == sorted([(None, made_up(i)) for i in range(12)], key=str)


def test_all_stages_with_clashing_columns_and_no_rows(spark, tmp_path):
    item = made_up(99, 30)
    texts = [made_up(i, 200) for i in range(20)]
    rows = [(i, t, "en", "a", len(t), "kept", 7) for i, t in enumerate(texts)]
    rows += [(50, "short", "en", "a", 5, "", 0), (51, texts[3], "en", "a", 9, "", 0), (52, texts[0] + " " + item, "en", "a", 9, "", 0), (None, None, None, None, None, None, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    schema = SCHEMA + ", _row string, n_lines int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == list(range(20))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(rows[:5], schema)
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), str(tmp_path)).count() == 0
