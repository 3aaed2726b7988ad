"""Removal of repeated text, found with suffix arrays.

Every byte covered by a string of 400 bytes that also starts anywhere else in
the corpus is removed.

Texts are cut into segments such that all places of one 400-byte string reach
the same shard: each such string is filed under the smallest hash of its 64-byte
grams, and a segment holds neighbouring strings filed alike.  A hash that one
place of the corpus has leads to no repeated string.  Of equal segments one is
sorted.  A hash whose segments are more than a shard holds (a common passage in
ever new surroundings) has them filed anew, by grams twice as long; once these
are whole strings, equal segments are all that is left to find.  Each shard
sorts the suffixes of its segments on disk by induced sorting; a string is
repeated when its suffix shares 400 bytes with a neighbour in that order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.llm import arrays
from toxtally.llm.filters import HashFilter
from toxtally.llm.induced_sort import RANGE, suffix_order
from toxtally.llm.tables import keeps_columns, saved

LENGTH = 400
GRAM = 64
# Segment text that one task sorts on average, and the most that one hash may bring to it, in bytes.
SHARD_BYTES = 1 << 20
# Bytes of text hashed at once when segments are found; a dozen arrays of 8 bytes each go with them.
BLOCK = 1 << 18
# Bits of the filters that keep most other texts from being shuffled: 2 MB (a prime, as row keys end alike).
FILTER_BITS = 16_777_213

_ALL_BYTES = arrays.mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_SEGMENT = "at bigint, n bigint, anchor bigint, content bigint, twice boolean"


def _segments(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, at, n, anchor, content, twice): runs of ``n`` string starts filed under one hash of ``gram`` bytes.

    ``twice`` tells that the gram with that hash stands there more than once.
    """
    width = length - gram + 1
    n_starts = np.maximum(np.diff(offsets) - length + 1, 0)
    for lo in range(0, len(data), BLOCK):
        part = data[lo : lo + BLOCK + length - 1]
        if len(part) < length:
            break
        powers, inverses = arrays._grow_powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_ALL_BYTES[part] * powers[: len(part)], out=sums[1:])
        hashes = arrays.mix((sums[gram:] - sums[:-gram]) * inverses[: len(sums) - gram])
        smallest = arrays.sliding_min(hashes, width)
        starts = np.arange(lo, lo + len(smallest))
        text = np.searchsorted(offsets, starts, "right") - 1
        inside = starts - offsets[text] < n_starts[text]
        new = np.ones(len(starts), bool)
        new[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])
        run = np.flatnonzero(new)
        since = np.arange(len(starts)) - run[np.cumsum(new) - 1]
        first = np.flatnonzero((since % width == 0) & inside)  # long runs of one hash are cut
        ends = np.append(np.flatnonzero((since % width == 0) | ~inside), len(starts))
        last = ends[np.searchsorted(ends, first, "right")]
        content = (sums[last + length - 1] - sums[first]) * inverses[first]
        windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
        twice = np.zeros(len(first), bool)
        for i in range(0, len(first), 1024):
            some, anchor = slice(i, i + 1024), smallest[first[i : i + 1024], None]
            low, high = windows[first[some]] == anchor, windows[last[some] - 1] == anchor
            apart = first[some] + low.argmax(axis=1) != last[some] - 1 + high.argmax(axis=1)
            twice[some] = apart | (low.sum(axis=1) > 1) | (high.sum(axis=1) > 1)
        yield text[first], starts[first] - offsets[text[first]], last - first, smallest[first], arrays.mix(content), twice


def _find_segments(rows: DataFrame, text: str, length: int, gram: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text):
            data, offsets = arrays.utf8(batch.column(text))
            keys = batch.column("row_key").to_numpy()
            for owner, at, n, anchor, content, twice in _segments(data, offsets, length, gram):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (keys[owner], at, n, arrays.signed(anchor), arrays.signed(content), twice)],
                    ["row_key", "at", "n", "anchor", "content", "twice"],
                )

    return rows.select("row_key", text).mapInArrow(read, f"row_key bigint, {_SEGMENT}")


def _cut(rows: DataFrame, text: str, length: int) -> DataFrame:
    """The text of each segment listed in ``segments``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text):
            data, offsets = arrays.utf8(batch.column(text))
            lists = batch.column("segments")
            flat = lists.flatten()
            owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            at, n = (flat.field(c).to_numpy() for c in ("at", "n"))
            begin = offsets[owner] + at
            parts = [data[b : b + k + length - 1].tobytes() for b, k in zip(begin.tolist(), n.tolist())]
            yield pa.RecordBatch.from_arrays(
                [flat.field("anchor"), flat.field("content"), flat.field("n"), pa.array(parts, pa.binary())],
                ["anchor", "content", "n", "bytes"],
            )

    return rows.mapInArrow(read, "anchor bigint, content bigint, n bigint, bytes binary")


def repeated_starts(pieces: list[bytes], length: int, folder: str) -> list[list[tuple[int, int]]]:
    """For each piece, the runs (first, last) of starts whose string of ``length`` bytes also starts elsewhere."""
    sizes = np.array([len(p) + 1 for p in pieces])
    letters = np.frombuffer(b"\xff".join(pieces) + b"\xff\xff", np.uint8).astype(np.int16) + 2
    ends = np.cumsum(sizes)
    letters[ends - 1] = 1  # between pieces
    letters[-1] = 0
    order = suffix_order(letters, folder, length)
    repeated, before = np.zeros(len(letters), bool), np.zeros(0, np.int64)
    for at in range(0, order.rows, RANGE):
        rows = order.read(at, at + RANGE)
        long = rows[:, 1] >= length
        repeated[rows[long, 0]] = True
        repeated[np.append(before, rows[:-1, 0])[long[1 - len(before) :]]] = True
        before = rows[-1:, 0]
    order.drop()
    found = []
    for end, size in zip(ends.tolist(), sizes.tolist()):
        marks = repeated[end - size : end - length].astype(np.int8)  # starts with a whole string left
        steps = np.diff(marks, prepend=0, append=0)
        found.append(list(zip(np.flatnonzero(steps == 1).tolist(), (np.flatnonzero(steps == -1) - 1).tolist())))
    return found


def _sort_shards(segments: DataFrame, n_shards: int, length: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, pieces = [], []
        for batch in batches:
            keys.append(batch.select(["anchor", "content", "n"]))
            pieces += batch.column("bytes").to_pylist()
        if not pieces:
            return
        with tempfile.TemporaryDirectory() as folder:  # of this task alone
            found = repeated_starts(pieces, length, folder)
        table = pa.Table.from_batches(keys).append_column(
            "starts",
            pa.array(
                [[{"first": a, "last": b} for a, b in runs] for runs in found],
                pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])),
            ),
        )
        yield from table.to_batches()

    return segments.repartition(n_shards, "anchor").mapInArrow(
        read, "anchor bigint, content bigint, n bigint, starts array<struct<first:bigint,last:bigint>>"
    )


def _repeated_spans(rows: DataFrame, text: str, length: int, gram: int) -> DataFrame:
    """(row_key, spans): for each text with repeated strings, the stretches (lo, hi) that they cover."""
    segments = saved(_find_segments(rows, text, length, gram), "segments")
    same = ["anchor", "content", "n"]
    distinct = saved(
        segments.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "at")).alias("one"), F.max("twice").alias("twice")),
        "distinct-segments",
    )
    anchors = distinct.groupBy("anchor").agg(
        F.count("*").alias("contents"),
        F.max("twice").alias("any_twice"),
        (F.sum(F.col("n") + length) > SHARD_BYTES).alias("crowded"),
    )
    chosen = saved(
        distinct.join(anchors.where("contents > 1 OR any_twice"), "anchor")
        .groupBy("one.row_key", "crowded")
        .agg(F.collect_list(F.struct("one.at", "n", "anchor", "content")).alias("segments")),
        "chosen-segments",
    )
    volume = dict(
        chosen.select("crowded", F.explode("segments").alias("s")).groupBy("crowded").agg(F.sum(F.col("s.n") + length)).collect()
    )

    def texts(crowded: bool) -> DataFrame:
        own = chosen.where(F.col("crowded") == crowded).drop("crowded")
        wanted = HashFilter(own, "row_key", FILTER_BITS).may_have_column("row_key")
        return _cut(rows.select("row_key", text).where(wanted).join(own, "row_key").drop("row_key"), text, length)

    marked = distinct.where("copies > 1").select(
        *same, F.array(F.struct(F.lit(0).cast("bigint").alias("first"), (F.col("n") - 1).alias("last"))).alias("starts")
    )
    if False in volume:
        found = _sort_shards(texts(False), volume[False] // SHARD_BYTES + 1, length)
        marked = marked.unionByName(found.where(F.size("starts") > 0))
    if True in volume:
        crowded = saved(texts(True).withColumn("row_key", F.monotonically_increasing_id()), "crowded-segments")
        inner = _repeated_spans(crowded, "bytes", length, min(2 * gram, length))
        starts = F.transform("spans", lambda s: F.struct(s["lo"].alias("first"), (s["hi"] - length).alias("last")))
        marked = marked.unionByName(crowded.drop("bytes").join(inner, "row_key").select(*same, starts.alias("starts")))
    return saved(
        segments.join(saved(marked, "repeated-segments"), same)
        .select("row_key", "at", F.explode("starts").alias("s"))
        .groupBy("row_key")
        .agg(
            F.sort_array(
                F.collect_set(
                    F.struct((F.col("at") + F.col("s.first")).alias("lo"), (F.col("at") + F.col("s.last") + length).alias("hi"))
                )
            ).alias("spans")
        ),
        "repeated-spans",
    )


@keeps_columns("text")
def remove_repeated_text(documents: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove repeated strings from every document.

    The text becomes ``kept_bytes`` (UTF-8; a cut can fall inside a character),
    with ``n_bytes`` of the input, ``n_removed`` and ``n_spans``, the number of
    separate stretches removed.  Strings are judged on the input; a repeat may
    overlap itself or be in the same document.  A null text counts as empty.
    Every row is returned, repeated rows too (they repeat each other, so long
    ones lose all text); columns named like the new ones are replaced.
    """
    new = ("row_key", "segments", "spans", "n_bytes", "n_removed", "n_spans", "kept_bytes")
    kept = [c for c in documents.columns if c != text and c not in new]
    rows = saved(documents.select(*kept, text).withColumn("row_key", F.monotonically_increasing_id()), "texts")
    spans = _repeated_spans(rows, text, length, min(GRAM, length))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text):
            data, offsets = arrays.utf8(batch.column(text))
            out = []
            for i, spans in enumerate(batch.column("spans")):
                own = data[offsets[i] : offsets[i + 1]]
                if spans.is_valid:
                    lo, hi = (spans.values.field(c).to_numpy() for c in ("lo", "hi"))
                    steps = np.zeros(len(own) + 1, np.int32)
                    np.add.at(steps, lo, 1)
                    np.add.at(steps, hi, -1)
                    gone = np.cumsum(steps[:-1]) > 0
                    n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    out.append((len(own), int(gone.sum()), n_spans, own[~gone].tobytes()))
                else:
                    out.append((len(own), 0, 0, own.tobytes()))
            columns = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(columns, types_out))],
                [*kept, "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )

    types_out = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    types = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)
    touched = HashFilter(spans, "row_key", FILTER_BITS).may_have_column("row_key")
    untouched = rows.where(~touched).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return (
        rows.where(touched)
        .join(spans, "row_key", "left")
        .unionByName(untouched)
        .drop("row_key")
        .mapInArrow(remove, f"{types}n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary")
    )
