"""Prepare a document corpus for training, stage by stage.

Each stage reads what the one before kept and writes a Parquet table of its
own; the last one returns the encoded corpus.  ``run`` applies all of them to a
folder's ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.llm import bpe, decontaminate, exact_dedup, jaccard_join, jobs, language
from toxtally.llm.tables import saved
from toxtally.sources import serving
from toxtally.sources.raw import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter: no language can be told for them.

    The others get the language that the network finds, in place of ``lang``
    where that is null.  It stays null when there are no labels to learn from.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    network = language.learn(docs.where(~jobs.held_out()))
    if network is None:
        return lettered
    found = language.identify(lettered.select(others, "text"), network)
    columns = {c: F.col("others")[c] for c in docs.columns if c != "text"}
    columns |= {"text": F.col("text"), "lang": F.coalesce("others.lang", "lang_pred")}
    return found.select(*(columns[c].alias(c) for c in docs.columns))


def first_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_dedup.DigestIndex(spark, serving.new_work_dir(spark, "digest-index"))
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id")
    return exact_dedup.drop_duplicates(exact_dedup.with_digest(rows, "document.text"), index).select("document.*")


def _with_key(docs: DataFrame) -> DataFrame:
    """(document, document_row): the documents with a key for each, as ids may be missing or repeated."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("document_row"))
    return saved(rows, "keyed-documents")


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word runs.

    One without an id stays only if none of its group has one.
    """
    rows = _with_key(docs)
    place = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "document_row").alias("place")
    groups = jaccard_join.near_duplicate_groups(rows.select(place, "document.text"), id_column="place", words=5, percent=80)
    row = F.col("place.document_row")
    others = saved(groups.where(F.col("component_id.document_row") != row).select(row), "near-duplicates")
    return rows.join(others, "document_row", "left_anti").select("document.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    rows = _with_key(docs)
    found = decontaminate.contaminated_words(rows.select("document_row", "document.text"), benchmark)
    hit = saved(found.where("n_hit > 0").select("document_row"), "contaminated")
    return rows.join(hit, "document_row", "left_anti").select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, ready for training."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", first_of_equal_texts),
    ("near-duplicate removal", first_of_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("token encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; returns the encoded corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
