"""Stored word-count queries and the approximate estimates."""

from __future__ import annotations

import pytest

from tests.conftest import as_rows, duck_for
from toxtally.operators import tokens as tok
from toxtally.operators import words as wd

TALLY_SCHEMA = "word string, count bigint"
# A made-up tally with punctuation-led words, ties and a zero count.
TALLY = [("a", 2), ("b", 2), ("c", 1), ("#tag", 10), ("(hello", 100), ("42", 1000), ("zero", 0), ("x", 99)]


@pytest.fixture
def tally(spark):
    return spark.createDataFrame(TALLY, TALLY_SCHEMA)


def test_lookup(tally):
    assert [tuple(r) for r in wd.word_lookup(tally, "A").collect()] == [("a", 2)]
    assert wd.word_lookup(tally, "z").count() == 0
    assert wd.word_lookup(tally, " a").count() == 0
    assert [r.word for r in wd.word_lookup(tally, "").collect()] == [r.word for r in wd.word_listing(tally).collect()]


def test_listing_is_code_point_order(tally):
    assert [r.word for r in wd.word_listing(tally).collect()] == ["#tag", "(hello", "42", "a", "b", "c", "x", "zero"]


def test_range_and_top(tally):
    assert sorted(r.word for r in wd.words_in_count_range(tally, 2, 2).collect()) == ["a", "b"]
    assert wd.words_in_count_range(tally, 5, 1).count() == 0
    assert [r.word for r in wd.top_words(tally, 4).collect()] == ["42", "(hello", "x", "#tag"]
    assert [r.word for r in wd.top_words(tally.where("count <= 2")).collect()] == ["b", "a", "c", "zero"]
    assert wd.top_words(tally.limit(0)).count() == 0


def test_histogram(tally):
    got = sorted(tuple(r) for r in wd.word_count_histogram(tally).collect())
    assert got == [(0, 1, 0), (1, 3, 5), (10, 2, 109), (100, 1, 100), (1000, 1, 1000)]


def test_quantiles_and_empty(spark, tally):
    got = {r.quantile: r.value for r in wd.approx_word_count_quantiles(tally).collect()}
    assert set(got) == set(wd.COUNT_QUANTILES)
    assert all(v in {c for _, c in TALLY} for v in got.values())
    empty = wd.approx_word_count_quantiles(spark.createDataFrame([], TALLY_SCHEMA)).collect()
    assert len(empty) == 4 and all(r.value is None for r in empty)


def test_quantile_rank_error_on_real_tally(spark, sf001):
    counts = spark.read.parquet(f"{sf001}/word_tally.parquet")
    values = sorted(r["count"] for r in counts.collect())
    n = len(values)
    for r in wd.approx_word_count_quantiles(counts).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, "value must be a count present in the table"
        target = r.quantile * n
        assert min(abs(k - target) for k in ranks) <= 0.005 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_word_queries_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_for(data_dir)
    counts = spark.read.parquet(f"{data_dir}/word_tally.parquet")
    assert as_rows(wd.word_listing(counts).collect(), True) == as_rows(
        con.execute(wd.WORD_LISTING_SQL).fetchall(), True
    )
    assert as_rows(wd.top_words(counts).collect(), True) == as_rows(con.execute(wd.TOP_WORDS_SQL).fetchall(), True)
    assert as_rows(wd.word_count_histogram(counts).collect()) == as_rows(
        con.execute(wd.WORD_COUNT_HISTOGRAM_SQL).fetchall()
    )
    assert as_rows(wd.words_in_count_range(counts, 2000, 9000).collect()) == as_rows(
        con.execute(wd.words_in_count_range_sql(2000, 9000)).fetchall()
    )


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_words_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    words = tok.tokenize_messages(tok.message_intake(spark.read.parquet(f"{data_dir}/messages.parquet"))).cache()
    exact = {r.word: r["count"] for r in tok.count_words(words).collect()}
    total = sum(exact.values())
    est = tok.approx_distinct_words(words).first()
    assert est.estTokens == total
    assert abs(est.estWords - len(exact)) <= 0.02 * len(exact)
    top = {r.word: r.estCount for r in tok.approx_top_words(words).collect()}
    must = {w for w, c in exact.items() if c >= 0.001 * total}
    never = {w for w, c in exact.items() if c < 0.0008 * total}
    assert must <= set(top) and not (set(top) & never)
    assert all(abs(top[w] - exact[w]) <= 0.02 * exact[w] for w in top)


def test_approx_top_words_with_a_dominant_word(spark):
    """One word is a third of all occurrences; the rest are spread thin."""
    rows = [("hot",)] * 3000 + [(f"w{i % 2000}",) for i in range(6000)] + [("warm",)] * 12
    words = spark.createDataFrame(rows, "word string").repartition(8)
    top = {r.word: r.estCount for r in tok.approx_top_words(words).collect()}
    assert top["hot"] == 3000 and top["warm"] == 12
    assert all(top.get(f"w{i}") is None for i in range(2000))
