"""Message tokenizer, track filter and word counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_rows, duck_for
from toxtally.operators import tokens as tok

SCHEMA = "msg_id bigint, lang string, text string"

# Made-up message texts, with the words each must give.
TEXT_CASES = [
    ("RT @bob: The cat, the HAT. #fun http://t.co/x", ["the", "cat", "the", "hat"]),
    ("rtfm httpd art", ["art"]),
    ('"#tag" .@bob "rt"', ["#tag", "@bob", "rt"]),
    ("(hello) wow! don't u.s.a.", ["(hello", "wow!", "don't", "u.s.a"]),
    (":-) &amp; 42", ["-", "&amp", "42"]),
    ("café ok… fine", ["fine"]),
    ("... :) ?", []),
    ("a b\tc\nd", ["a", "b", "c", "d"]),
    ("x　y z\u0085w", ["x", "y", "z", "w"]),
    ("", []),
    (None, []),
]


def _messages(spark, texts, lang="en"):
    return spark.createDataFrame([(i, lang, t) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("text,words", TEXT_CASES)
def test_tokenize_cases(spark, text, words):
    got = [r.word for r in tok.tokenize_messages(_messages(spark, [text])).collect()]
    assert got == words


def test_stages_keep_ids_and_repeats(spark):
    msgs = _messages(spark, ["A a #x café. b..", "A"])
    split = as_rows(tok.split_words(msgs).collect())
    assert split == as_rows([(0, "a"), (0, "a"), (0, "#x"), (0, "café."), (0, "b.."), (1, "a")])
    assert as_rows(tok.drop_markup_words(tok.split_words(msgs)).collect()) == as_rows(
        [(0, "a"), (0, "a"), (0, "café."), (0, "b.."), (1, "a")]
    )
    stripped = tok.strip_punctuation(tok.drop_markup_words(tok.split_words(msgs)))
    assert ("b" in [r.word for r in stripped.collect()]) and ("café" in [r.word for r in stripped.collect()])
    ascii_only = as_rows(tok.keep_ascii_words(tok.split_words(msgs)).collect())
    assert ascii_only == as_rows([(0, "a"), (0, "a"), (0, "#x"), (0, "b.."), (1, "a")])


def test_strip_keeps_empty_tokens(spark):
    msgs = _messages(spark, ["... x"])
    got = [r.word for r in tok.strip_punctuation(tok.split_words(msgs)).collect()]
    assert got == ["", "x"]


# Made-up messages for the track filter, and whether each is kept.
TRACK_CASES = [
    ("The end", "en", True),
    ("U there?", "en", True),
    ("(you)", "en", True),
    ("then rtfm", "en", False),
    ("café a", "en", True),
    ("it_a_b", "en", False),
    ("x-i-y", "en", True),
    ("the", "EN", False),
    ("the", None, False),
    ("", "en", False),
    ("naïve ünd", "en", False),
]


@pytest.mark.parametrize("text,lang,kept", TRACK_CASES)
def test_track_filter(spark, text, lang, kept):
    df = spark.createDataFrame([(1, lang, text)], SCHEMA)
    assert (tok.track_filter(df).count() == 1) is kept


def test_intake_keeps_blank_punctuation_and_null_lang(spark):
    df = spark.createDataFrame([(1, None, "  "), (2, "en", ""), (3, "en", None), (4, "fr", "!")], SCHEMA)
    assert sorted(r.msg_id for r in tok.message_intake(df).collect()) == [1, 4]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_tokenizer_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_for(data_dir)
    msgs = spark.read.parquet(f"{data_dir}/messages.parquet")
    got = tok.tokenize_messages(msgs)
    assert as_rows(got.collect()) == as_rows(con.execute(tok.TOKENIZE_MESSAGES_SQL).fetchall())
    counts = tok.word_counts(msgs)
    assert as_rows(counts.collect()) == as_rows(con.execute(tok.WORD_COUNTS_SQL).fetchall())


def test_word_laws(spark, sf001):
    words = tok.tokenize_messages(spark.read.parquet(f"{sf001}/messages.parquet"))
    bad = words.where(
        (F.col("word") == "")
        | F.col("word").rlike(r"[^\x00-\x7F]")
        | (F.col("word") != F.lower("word"))
        | F.col("word").rlike("^[\"?><,'.:;)]|[\"?><,'.:;)]$")
    )
    assert bad.count() == 0


def test_word_count_updates_are_one_to_n(spark):
    words = spark.createDataFrame([("a",)] * 5 + [("b",)] * 2 + [("c",)], "word string")
    got = sorted(tuple(r) for r in tok.word_count_updates(words).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1), ("b", 2), ("c", 1)]


def test_expansion_spreads_large_counts(spark):
    from toxtally.operators.expand import expand_sequence

    df = spark.createDataFrame([("hot", 250), ("cold", 1), ("none", 0)], "word string, n bigint")
    got = expand_sequence(df, "n", "k", ["word"], chunk=7)
    rows = sorted((r.word, r.k) for r in got.collect())
    assert rows == sorted([("hot", i) for i in range(1, 251)] + [("cold", 1)])


def test_hourly_counts_match_brute_force(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/messages.parquet")
    words = tok.tokenize_messages(tok.track_filter(msgs), keep=("msg_id", "created_at"))
    got = tok.hourly_word_counts(words)
    brute = (
        words.withColumn("window_start", F.date_trunc("hour", "created_at"))
        .groupBy("window_start", "word")
        .count()
    )
    assert as_rows(got.collect()) == as_rows(brute.collect())
