"""Stages of the corpus pipeline on tables with missing labels and ids; all texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string"


def test_unlabelled_documents_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "été", None), (3, "12 !", None), (4, None, None)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (2, None)]


def test_rows_without_an_id_of_their_own_are_judged_alone(spark, scratch):
    passage = " ".join(f"w{i}" for i in range(30))
    other = " ".join(f"v{i}" for i in range(30))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"{passage} a", "en"), (7, f"{passage} b", "en"), (7, other, "en"), (None, f"{other} c", "en"), (None, "clean", "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = lambda df: sorted(r.text for r in df.collect())
    assert texts(corpus_pipeline.first_of_near_duplicates(spark, docs, scratch)) == ["clean", other, f"{passage} b"]
    assert texts(corpus_pipeline.without_benchmark_passages(spark, docs, scratch)) == ["clean", other, f"{other} c"]


def test_stages_return_the_columns_of_the_documents(spark, scratch):
    spark.createDataFrame([(1, "no such words")], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    names = "score has_letter row_key document_row text_sha256 keep_id lang_pred".split()
    rows = [(i, text, "en", *names) for i, text in enumerate(["some words here", "other words there"])]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns and sorted(tuple(r) for r in out.collect()) == rows
