"""Corpus jobs, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source,
n_chars), ``benchmark.parquet`` (item_id, text), ``pages.parquet`` (page_id,
url, html) and ``conversations.parquet`` (conv_id, turn, role, text).  Each job
applies one operator to its whole table and reduces the texts it makes to
digests, one row per document.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.llm import (
    bpe,
    chat,
    collocations,
    decontaminate,
    exact_dedup,
    jaccard_join,
    language,
    licenses,
    pieces,
    repeated_text,
    source_divergence,
    surrogates,
    url_rules,
)
from toxtally.llm.tables import saved
from toxtally.sources import serving
from toxtally.sources.raw import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def contaminated_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, and the items they come from."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.contaminated_words(documents, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda x: x["exact"])
    starts = F.transform(base, lambda x: x["first_word"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"),
        names(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["coverage"])), F.lit(0.0)).alias("score"),
    )


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one of its equal texts that stays.

    Documents arrive in order of their ids: the earlier half is in the index
    before the whole table is looked up, so only texts new since are appended.
    """
    index = exact_dedup.DigestIndex(spark, serving.new_work_dir(spark, "digest-index"))
    rows = exact_dedup.with_digest(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    rows = saved(rows, "digests")
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    exact_dedup.load(rows.where(F.col("doc_id") <= F.lit(middle)), index)
    marked = exact_dedup.mark_duplicates(rows, index)
    return marked.select("doc_id", "keep_id", "group_size", "kept", exact_dedup.DIGEST)


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its url."""
    judged = url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def chat_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for training, read the tokens back and digest what they say."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    formatted = chat.format_turns(conversations.select("conv_id", "turn", "role", "text"), path)
    return chat.conversation_digests(chat.read_turns(formatted.drop("text", "role"), path))


def held_out() -> Column:
    """True for the third of the documents that no language model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a network trained on the labels of two thirds of them."""
    documents = _table(spark, data_dir, "documents")
    network = language.learn(documents.where(~held_out()))
    found = language.identify(documents.select("doc_id", "text", held_out().alias("held_out")), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def token_digests_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document, decode it again and digest both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.digests(bpe.encode(documents, path), path)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicate_groups(documents).select("doc_id", "n_shingles", "component_id")


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that repeat."""
    left = repeated_text.remove_repeated_text(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def surrogates_job(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The documents with personal data replaced; without a key, a new one is drawn."""
    secret = key.encode() if key else secrets.token_bytes(32)
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents"), secret)


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source is from that of the others in its language."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))


def piece_digests_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document in SentencePiece ids, decode it again and digest both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.digests(pieces.encode(documents, path), path)


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
