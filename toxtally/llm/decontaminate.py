"""Benchmark decontamination by winnowing.

A document word is contaminated when it lies in an occurrence of a benchmark
window: ten consecutive words of one item, or a whole item that is shorter.
Of every ten-word window, the five-word gram with the smallest hash is kept as
a fingerprint.  Equal windows keep the same one, so joining the fingerprints
of documents and items meets every shared window; each meeting is then
extended word by word to the full shared span.  Short items are looked up by
the hash of the whole item instead.

The documents are read once and their text is never shuffled: a bitmap of
fixed size built from the benchmark drops nearly all fingerprints before the
join, and it only ever lets too many through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.llm import arrays
from toxtally.llm.filters import HashFilter
from toxtally.llm.tables import keeps_columns, saved

WINDOW = 10
GRAM = 5
# Bits of the benchmark bitmap: 512 KB, however large the benchmark.
FILTER_BITS = 1 << 22

_REACH = WINDOW - GRAM
_MARKS = "array<struct<hash:bigint,at:bigint,size:int,around:array<bigint>>>"


def _selected(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Word positions of the grams kept: the first smallest one of each window."""
    left = arrays.room(firsts)
    hashes = arrays.grams(words, GRAM)
    width = WINDOW - GRAM + 1
    smallest = arrays.sliding_min(hashes, width)
    starts = np.flatnonzero(left[: len(smallest)] >= WINDOW)
    chosen = np.full(len(starts), -1, np.int64)
    for j in range(width):
        here = (chosen < 0) & (hashes[starts + j] == smallest[starts])
        chosen[here] = starts[here] + j
    return np.unique(chosen)


def _around(words: np.ndarray, firsts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the words up to five before and after each gram; 0 beyond the text."""
    text = np.searchsorted(firsts, at, "right") - 1
    where = at[:, None] + np.arange(-_REACH, GRAM + _REACH)
    inside = (where >= firsts[text][:, None]) & (where < firsts[text + 1][:, None])
    return np.where(inside, words[np.clip(where, 0, len(words) - 1)], np.uint64(0))


def _marks(words, firsts, whole_lengths, keep):
    """Fingerprints (size 5, with surroundings) and whole-item hashes of given lengths."""
    at = _selected(words, firsts)
    hashes = arrays.grams(words, GRAM)[at]
    kept = keep(hashes)
    at, hashes = at[kept], hashes[kept]
    found = [(at, hashes, np.zeros(len(at), np.int32), _around(words, firsts, at))]
    left = arrays.room(firsts)
    for k in whole_lengths:
        runs = arrays.grams(words, k)
        here = np.flatnonzero(keep(runs) & (left[: len(runs)] >= k))
        found.append((here, runs[here], np.full(len(here), k, np.int32), None))
    return found


def _mark_rows(found, firsts) -> pa.ListArray:
    """One list of marks per text."""
    at = np.concatenate([x[0] for x in found])
    text = np.searchsorted(firsts, at, "right") - 1
    order = np.argsort(text, kind="stable")
    sizes = np.concatenate([np.full(len(x[0]), WINDOW + GRAM if x[3] is not None else 0) for x in found])
    around = found[0][3].ravel()
    values = pa.StructArray.from_arrays(
        [
            pa.array(arrays.signed(np.concatenate([x[1] for x in found]))),
            pa.array(at - firsts[text]),
            pa.array(np.concatenate([x[2] for x in found])),
            arrays.list_array(sizes, arrays.signed(around)),
        ],
        ["hash", "at", "size", "around"],
    ).take(pa.array(order))
    return arrays.list_array(np.bincount(text, minlength=len(firsts) - 1), values)


def _benchmark_marks(benchmark: DataFrame, text: str, item: str) -> DataFrame:
    """(item, hash, size, around): fingerprints of items, whole hashes of short ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text):
            words, firsts = arrays.hash_words(*arrays.utf8(batch.column(text)), arrays.ALNUM)
            counts = np.diff(firsts)
            found = _marks(words, firsts, (), lambda h: np.ones(len(h), bool))
            for k in range(1, WINDOW):
                runs, whole = arrays.grams(words, k), firsts[:-1][counts == k]
                found.append((whole, runs[whole], np.full(len(whole), k, np.int32), None))
            yield pa.RecordBatch.from_arrays([batch.column(item), _mark_rows(found, firsts)], ["item", "marks"])

    rows = benchmark.select(F.col(item).cast("string").alias(item), text)
    marks = rows.mapInArrow(read, f"item string, marks {_MARKS}")
    return marks.select("item", F.explode("marks").alias("m")).select("item", "m.hash", "m.size", "m.around").distinct()


@keeps_columns("text")
def contaminated_words(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", benchmark_text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` (sorted ids, as strings) to every document.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z.  Null and empty texts have no words, on either side.  An item without
    an id still marks words but is not listed; repeated items are listed once.
    Every row is returned, repeated rows too, in columns of its own plus the
    three new ones, which replace any of the same name.
    """
    marks = saved(_benchmark_marks(benchmark, benchmark_text, item), "benchmark-marks")
    known = HashFilter(marks, "hash", FILTER_BITS)
    lengths = [r[0] for r in marks.where("size > 0").select("size").distinct().collect()]  # 9 at most

    kept = [c for c in documents.columns if c not in ("n_words", "n_hit", "items", "row_key", "marks") and c != text]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in arrays.slices(batches, text):
            words, firsts = arrays.hash_words(*arrays.utf8(batch.column(text)), arrays.ALNUM)
            found = _marks(words, firsts, lengths, known.may_have)
            keys = np.arange(row, row + len(batch))
            row += len(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(keys), pa.array(np.diff(firsts)), _mark_rows(found, firsts)],
                [*kept, "row_key", "n_words", "marks"],
            )

    types = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)
    read_rows = documents.select(*kept, text).mapInArrow(read, f"{types}row_key bigint, n_words bigint, marks {_MARKS}")
    rows = saved(read_rows, "document-marks")

    hits = (
        rows.select("row_key", F.explode("marks").alias("d"))
        .select("row_key", "d.at", F.col("d.hash").alias("hash"), F.col("d.size").alias("size"), F.col("d.around").alias("here"))
        .join(marks, ["hash", "size"])
    )
    same = lambda i: (F.col("here")[i] == F.col("around")[i]) & (F.col("here")[i] != 0)
    before, after = F.lit(0), F.lit(0)
    for j in range(_REACH):  # from the far end in: count the equal words next to the gram
        before = F.when(same(j), before + 1).otherwise(F.lit(0))
        after = F.when(same(WINDOW + GRAM - 1 - j), after + 1).otherwise(F.lit(0))
    gram = F.lit(True)
    for j in range(_REACH, WINDOW):
        gram = gram & same(j)
    long_span = gram & (before + after + GRAM >= WINDOW)
    spans = hits.select(
        "row_key",
        "item",
        F.when(F.col("size") > 0, F.col("at")).otherwise(F.col("at") - before).alias("first"),
        F.when(F.col("size") > 0, F.col("at") + F.col("size")).otherwise(F.col("at") + GRAM + after).alias("last"),
        (F.col("size") > 0).alias("whole"),
        long_span.alias("long_span"),
    ).where("whole OR long_span")
    per_row = spans.groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    # Length of the union of the sorted spans.
    union = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], a["end"]))).cast("bigint").alias("n"),
            F.greatest(a["end"], s["last"]).cast("bigint").alias("end"),
        ),
        lambda a: a["n"],
    )
    found = per_row.select("row_key", union.alias("n_hit"), "items")
    out = rows.drop("marks").join(found, "row_key", "left").drop("row_key")
    return out.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", F.array().cast("array<string>"))})
