"""Merging the word-count store in place, also when a merge stops half way."""

from __future__ import annotations

import pytest

from tests.conftest import as_rows, duck_for
from toxtally.operators import tokens, words
from toxtally.plans import message_jobs as jobs
from toxtally.sources import count_store, serving


def _counts(df):
    rows = [(r["word"], r["count"]) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.fixture
def store(spark, scratch):
    path = f"{scratch}/store"
    count_store.create_store(spark, path, spark.createDataFrame([("a", 5), ("z", 1)], count_store.COUNT_SCHEMA))
    return path


def _add(spark, store, batch, writer, **counts):
    count_store.upsert_counts(spark, store, spark.createDataFrame(list(counts.items()), count_store.COUNT_SCHEMA), batch, writer)


def test_counting_goes_on_after_a_merge(spark, store):
    _add(spark, store, 0, "one", a=1, b=2)
    _add(spark, store, 0, "two", a=3)
    for _ in range(2):
        count_store.merge_store(spark, store)
        assert _counts(count_store.stored_rows(spark, store)) == {"a": 9, "b": 2, "z": 1}
    _add(spark, store, 0, "one", a=1, b=2)  # the stream repeats a batch that is merged already
    _add(spark, store, 1, "one", a=4)
    _add(spark, store, 0, "three", c=1)
    assert _counts(count_store.read_store(spark, store)) == {"a": 12, "b": 2, "z": 1, "c": 1}
    count_store.merge_store(spark, store)
    assert _counts(count_store.stored_rows(spark, store)) == {"a": 12, "b": 2, "z": 1, "c": 1}


@pytest.mark.parametrize("stops_at", ["counts", "batches"])
def test_a_merge_that_stops_loses_nothing(spark, store, monkeypatch, stops_at):
    _add(spark, store, 0, "one", a=1, b=2)
    write = serving.write_table

    def stop(df, path, *args, **options):
        if path.endswith(stops_at):
            raise RuntimeError("stopped")
        write(df, path, *args, **options)

    monkeypatch.setattr(serving, "write_table", stop)
    with pytest.raises(RuntimeError):
        count_store.merge_store(spark, store)
    monkeypatch.setattr(serving, "write_table", write)
    _add(spark, store, 1, "one", b=3)
    assert _counts(count_store.read_store(spark, store)) == {"a": 6, "b": 3, "z": 1}
    count_store.merge_store(spark, store)
    assert _counts(count_store.stored_rows(spark, store)) == {"a": 6, "b": 3, "z": 1}


def test_merged_store_of_the_feed_equals_the_resumed_counts(spark, sf0001):
    merged = _counts(jobs.compact_count_store_job(spark, sf0001))
    assert merged == _counts(jobs.resume_word_counts_job(spark, sf0001)) and merged


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trending_words_match_sql(spark, data_root, folder):
    found = jobs.trending_words_job(spark, f"{data_root}/{folder}").collect()
    sql = words.trending_words_sql(tokens.HOURLY_WORD_COUNTS_SQL)
    assert as_rows(found) == as_rows(duck_for(f"{data_root}/{folder}").execute(sql).fetchall())
