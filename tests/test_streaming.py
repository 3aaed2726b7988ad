"""Streaming jobs: batch equivalence, restarts, replays and per-row outcomes."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import as_rows
from toxtally.plans import message_jobs as mj
from toxtally.operators import tokens as tok
from toxtally.sources import count_store
from toxtally.streaming import messages as msg
from toxtally.streaming import word_count as wc

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

ARROW_SCHEMA = pa.schema(
    [
        ("msg_id", pa.int64()),
        ("created_at", pa.timestamp("us", tz="UTC")),
        ("received_at", pa.timestamp("us", tz="UTC")),
        ("lang", pa.string()),
        ("text", pa.string()),
    ]
)


def write_feed_file(folder: str, index: int, rows: list[tuple]) -> None:
    """Write one feed file; later files get later modification times."""
    os.makedirs(folder, exist_ok=True)
    frame = pd.DataFrame(rows, columns=["msg_id", "created_at", "received_at", "lang", "text"])
    for c in ("created_at", "received_at"):
        frame[c] = pd.to_datetime(frame[c]).dt.tz_localize("UTC")
    path = f"{folder}/feed-{index:04d}.parquet"
    pq.write_table(pa.Table.from_pandas(frame, schema=ARROW_SCHEMA, preserve_index=False), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def minutes(m: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def counts_of(df) -> dict:
    return {r.word: r["count"] for r in df.collect()}


# Made-up feed: two files, a repeated delivery, an untracked message and a
# non-English one.
FILE_1 = [
    (1, minutes(0), minutes(1), "en", "a b a"),
    (2, minutes(2), minutes(3), "fr", "a b"),
    (3, minutes(4), minutes(5), "en", "no tracked words"),
]
FILE_2 = [
    (4, minutes(6), minutes(7), "en", "b c the"),
    (1, minutes(0), minutes(8), "en", "a b a"),
]


def test_word_counts_survive_restart_and_replay(spark, scratch):
    feed, store, ckpt = f"{scratch}/feed", f"{scratch}/store", f"{scratch}/ckpt"
    write_feed_file(feed, 1, FILE_1)
    wc.stream_word_counts(spark, feed, store, ckpt)
    assert counts_of(count_store.read_store(spark, store)) == {"a": 2, "b": 1}

    write_feed_file(feed, 2, FILE_2)
    wc.stream_word_counts(spark, feed, store, ckpt)
    final = {"a": 4, "b": 3, "c": 1, "the": 1}
    assert counts_of(count_store.read_store(spark, store)) == final

    # Forget that the last batch committed: the restart replays it.
    commits = sorted(os.listdir(f"{ckpt}/commits"), key=lambda n: (len(n), n))
    last = [n for n in commits if not n.startswith(".")][-1]
    os.remove(f"{ckpt}/commits/{last}")
    if os.path.exists(f"{ckpt}/commits/.{last}.crc"):
        os.remove(f"{ckpt}/commits/.{last}.crc")
    wc.stream_word_counts(spark, feed, store, ckpt)
    assert counts_of(count_store.read_store(spark, store)) == final

    batch = spark.read.schema(msg.MESSAGE_SCHEMA).parquet(feed)
    assert counts_of(tok.tracked_word_counts(batch)) == final


def test_stream_equals_batch_on_real_feed(spark, sf0001, scratch):
    source = spark.read.parquet(f"{sf0001}/messages.parquet")
    pdf = source.toPandas()
    feed = f"{scratch}/feed"
    for i, part in enumerate(range(0, len(pdf), 200)):
        rows = list(pdf.iloc[part : part + 200].itertuples(index=False, name=None))
        write_feed_file(feed, i, rows)
    store = f"{scratch}/store"
    wc.stream_word_counts(spark, feed, store, f"{scratch}/ckpt", max_files_per_trigger=1)
    assert counts_of(count_store.read_store(spark, store)) == counts_of(tok.tracked_word_counts(source))


def test_resume_continues_stored_counts(spark, scratch):
    feed, store = f"{scratch}/feed", f"{scratch}/store"
    write_feed_file(feed, 1, FILE_1)
    tally = spark.createDataFrame([("a", 10), ("zebra", 5)], "word string, count bigint")
    wc.stream_word_counts(spark, feed, store, f"{scratch}/ckpt", initial=tally)
    assert counts_of(count_store.read_store(spark, store)) == {"a": 12, "b": 1, "zebra": 5}
    # A second start with other initial counts does not reset the store.
    wc.stream_word_counts(spark, feed, store, f"{scratch}/ckpt", initial=tally.limit(0))
    assert counts_of(count_store.read_store(spark, store)) == {"a": 12, "b": 1, "zebra": 5}
    count_store.compact_store(spark, store, f"{scratch}/store2")
    assert counts_of(count_store.read_store(spark, f"{scratch}/store2")) == {"a": 12, "b": 1, "zebra": 5}


# Made-up deliveries: message 1 three times (one exact copy), message 2 again
# in a later file, message 3 with no text, message 4 with no language.
DEDUP_1 = [
    (1, minutes(0), minutes(2), "en", "hello a"),
    (1, minutes(0), minutes(1), "en", "hello a"),
    (1, minutes(0), minutes(1), "en", "hello a"),
    (2, minutes(3), minutes(4), "en", "the x"),
    (3, minutes(5), minutes(6), "en", "  "),
    (6, minutes(5), minutes(6), "en", "two texts"),
    (6, minutes(5), minutes(6), "en", "at once"),
]
DEDUP_2 = [
    (2, minutes(3), minutes(400), "en", "the x"),
    (4, minutes(7), minutes(8), None, "you"),
    (5, minutes(9), minutes(10), "en", None),
]


def test_dedup_keeps_first_arrival(spark, scratch):
    feed = f"{scratch}/feed"
    write_feed_file(feed, 1, DEDUP_1)
    write_feed_file(feed, 2, DEDUP_2)
    out = msg.run_dedup(spark, feed, f"{scratch}/out", f"{scratch}/ckpt")
    got = {r.msg_id: r.received_at for r in out.collect()}
    assert out.count() == 6
    assert got[1] == minutes(1) and got[2] == minutes(4)


def test_quarantine_reasons(spark, scratch):
    feed = f"{scratch}/feed"
    write_feed_file(feed, 1, DEDUP_1)
    write_feed_file(feed, 2, DEDUP_2)
    q = msg.run_quarantine(spark, feed, f"{scratch}/passed", f"{scratch}/q", f"{scratch}/ckpt")
    got = sorted((r.msg_id, r.received_at, r.reason) for r in q.collect())
    assert got == sorted(
        [
            (1, minutes(2), "repeat"),
            (1, minutes(1), "repeat"),
            (2, minutes(400), "repeat"),
            (3, minutes(6), "no_text"),
            (4, minutes(8), "no_lang"),
            (5, minutes(10), "no_text"),
        ]
    )
    passed = msg.read_batches(spark, f"{scratch}/passed", msg.MESSAGE_SCHEMA)
    assert sorted(r.msg_id for r in passed.collect()) == [1, 2, 6, 6]


def test_quarantine_matches_brute_force_on_real_feed(spark, odd_dir, scratch):
    # The feed delivers files in arrival order, so the files are cut from the
    # rows sorted by arrival time.
    source = spark.read.parquet(f"{odd_dir}/messages.parquet").orderBy("received_at").toPandas()
    feed = f"{scratch}/feed"
    for i, part in enumerate(range(0, len(source), 2000)):
        write_feed_file(feed, i, list(source.iloc[part : part + 2000].itertuples(index=False, name=None)))
    q = msg.run_quarantine(spark, feed, f"{scratch}/passed", f"{scratch}/q", f"{scratch}/ckpt")

    import re

    blank = re.compile(
        "^[\t-\r\x1c-\x20\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]*$"
    )
    expected = []
    first, seen = source.groupby("msg_id")["received_at"].min(), set()
    for row in source.itertuples(index=False, name="Row"):
        if row.text is None or blank.match(row.text):
            expected.append((row.msg_id, row.received_at, "no_text"))
        elif row.lang is None:
            expected.append((row.msg_id, row.received_at, "no_lang"))
        elif row.received_at > first[row.msg_id] or row in seen:
            expected.append((row.msg_id, row.received_at, "repeat"))
        seen.add(row)

    def norm(t):
        return t.tz_localize(None).to_pydatetime() if hasattr(t, "tz_localize") else t

    want = sorted((int(m), norm(t), r) for m, t, r in expected)
    assert sorted((r.msg_id, r.received_at, r.reason) for r in q.collect()) == want


def test_hourly_stream_emits_finished_hours_once(spark, scratch):
    feed, sink = f"{scratch}/feed", f"{scratch}/sink"
    write_feed_file(feed, 1, [(1, minutes(10), minutes(11), "en", "a a"), (2, minutes(70), minutes(71), "en", "a")])
    write_feed_file(feed, 2, [(3, minutes(600), minutes(601), "en", "the")])
    write_feed_file(feed, 3, [(4, minutes(20), minutes(602), "en", "a")])
    wc.hourly_word_count_stream(spark, feed, sink, f"{scratch}/ckpt")
    got = as_rows(spark.read.parquet(sink).collect())
    # Hours 0 and 1 are final once rows written at 10:00 arrive and are
    # written once each; hour 10 is still open.  The row written at 00:20
    # and received at 10:02 is beyond the allowed lateness: Spark may still
    # count it, but never drops a row within the allowance.
    hours = [(t, w) for t, w, _ in got]
    assert sorted(hours) == [(T0, "a"), (minutes(60), "a")]
    counts = {t: c for t, _, c in got}
    assert counts[T0] in (2, 3) and counts[minutes(60)] == 1


def test_hourly_batch_uses_same_code(spark):
    df = spark.createDataFrame(
        [(1, minutes(10), "a"), (2, minutes(20), "a"), (3, minutes(70), "b")], "msg_id bigint, created_at timestamp, word string"
    )
    got = as_rows(tok.hourly_word_counts(df).collect())
    assert got == as_rows([(T0, "a", 2), (minutes(60), "b", 1)])


def test_hourly_stream_plus_open_hours_equals_batch(spark, sf0001, scratch):
    source = spark.read.parquet(f"{sf0001}/messages.parquet").orderBy("received_at").toPandas()
    feed = f"{scratch}/feed"
    for i, part in enumerate(range(0, len(source), 150)):
        write_feed_file(feed, i, list(source.iloc[part : part + 150].itertuples(index=False, name=None)))
    wc.hourly_word_count_stream(spark, feed, f"{scratch}/out", f"{scratch}/ckpt")
    got = wc.read_hourly_counts(spark, f"{scratch}/out", f"{scratch}/ckpt")
    batch = spark.read.schema(msg.MESSAGE_SCHEMA).parquet(feed)
    words = tok.tokenize_messages(tok.track_filter(batch), keep=("msg_id", "created_at"))
    assert as_rows(got.collect()) == as_rows(tok.hourly_word_counts(words).collect())


def test_each_batch_upserts_the_running_counts_it_changed(spark, scratch):
    feed, store, ckpt = f"{scratch}/feed", f"{scratch}/store", f"{scratch}/ckpt"
    write_feed_file(feed, 1, [(1, minutes(0), minutes(1), "en", "a b a")])
    wc.stream_word_counts(spark, feed, store, ckpt)
    write_feed_file(feed, 2, [(2, minutes(2), minutes(3), "en", "b c u")])
    wc.stream_word_counts(spark, feed, store, ckpt)
    updates = spark.read.parquet(f"{store}/updates")
    per_batch = sorted((r.batch_id, r.word, r["count"]) for r in updates.collect())
    assert per_batch == [(0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 1), (1, "u", 1)]
    assert counts_of(count_store.read_store(spark, store)) == {"a": 2, "b": 2, "c": 1, "u": 1}


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    whole = spark.read.parquet(f"{sf0001}/messages.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/feed/messages.parquet")
    for job in (mj.message_intake_job, mj.dedup_message_stream_job, mj.message_quarantine_job):
        from_file, from_folder = job(spark, sf0001), job(spark, f"{scratch}/feed")
        assert from_file.count() == from_folder.count() > 0


def test_store_reopened_with_a_new_checkpoint_adds_to_its_counts(spark, scratch):
    store = f"{scratch}/store"
    count_store.create_store(spark, store)
    changed = lambda **counts: spark.createDataFrame(list(counts.items()), "word string, count bigint")
    first, second = (count_store.writer_id(spark, f"{scratch}/{c}") for c in ("one", "two"))
    assert count_store.writer_id(spark, f"{scratch}/one") == first != second
    count_store.upsert_counts(spark, store, changed(a=1), 0, first)
    count_store.upsert_counts(spark, store, changed(a=2, b=1), 1, first)
    count_store.upsert_counts(spark, store, changed(a=1), 0, second)
    assert {r["word"]: r["count"] for r in count_store.read_store(spark, store).collect()} == {"a": 3, "b": 1}
