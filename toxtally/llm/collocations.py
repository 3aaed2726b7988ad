"""Phrases whose words stand together far more often than their parts suggest.

Phrases are counted length by length, and only where all shorter phrases inside them
are frequent.  Every task turns its share of the texts into weighted automata, one per
range of phrases; the automata of a range are united and their counts add up.  The
counts of a longer phrase's parts come from the automata of the ranges they lie in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxtally.llm import arrays
from toxtally.llm.count_automaton import CountAutomaton, sorted_counts
from toxtally.llm.filters import HashFilter
from toxtally.llm.tables import saved

# Bytes of text read at once, and phrases that a task gathers before it passes them on.
READ_AT_ONCE = 1 << 21
GATHERED = 1 << 21
# Phrases of the text for each range, and look-ups in one automaton by one task.
RANGE_PHRASES = 1 << 23
LOOKUPS = 1 << 20
# Bits of the filters for frequent words and pairs: 4 and 16 MB.
WORD_BITS = 1 << 25
PAIR_BITS = 1 << 27

_GAPS = b" \t"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_IN_WORD = np.array([b not in _GAPS + _BREAKS for b in range(256)])
_IS_BREAK = np.array([b in _BREAKS for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class _Words:
    """The words of a batch: distinct ones, and for every word its number, piece and row."""

    def __init__(self, batch: pa.RecordBatch, seed: int):
        data, offsets = arrays.utf8(batch.column("text"))
        inside = _IN_WORD[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = offsets[:-1][np.diff(offsets) > 0]
        first[borders] = inside[borders]
        starts = np.flatnonzero(first)
        letters = _LOWER[data[inside]]
        ends = np.append((np.cumsum(inside) - 1)[starts], len(letters)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
        self.distinct, self.number = words.dictionary, words.indices.to_numpy()
        self.row = np.searchsorted(offsets, starts, "right") - 1
        self.piece = np.cumsum(_IS_BREAK[data])[starts] + self.row
        # A word's 64-bit symbol depends on its language, too.
        langs = batch.column("lang").dictionary_encode()
        self.lang = langs.indices.to_numpy()[self.row]
        self.langs = langs.dictionary
        values = arrays.mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 10)) | np.uint64(1)
        hashes, lang_hashes = (arrays.hash_words(*arrays.utf8(x), values)[0] for x in (self.distinct, self.langs))
        if len(lang_hashes) < len(self.langs):  # an empty name has no word to hash
            lang_hashes = np.insert(lang_hashes, self.langs.index("").as_py(), np.uint64(0))
        self.symbol = arrays.mix(hashes[self.number] + np.uint64(3) * lang_hashes[self.lang])


def _count_words(documents: DataFrame, seed: int) -> DataFrame:
    """(symbol, lang, word, n) for every word of every language."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", READ_AT_ONCE):
            words = _Words(batch, seed)
            symbols, at, n = np.unique(words.symbol, return_index=True, return_counts=True)
            columns = [
                pa.array(arrays.signed(symbols)),
                words.langs.take(pa.array(words.lang[at])),
                words.distinct.take(pa.array(words.number[at])),
                pa.array(n.astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["symbol", "lang", "word", "n"])

    counted = documents.mapInArrow(read, "symbol bigint, lang string, word string, n bigint")
    return counted.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n"))


def _ranges(phrases: np.ndarray, bits: int) -> np.ndarray:
    """The range of each phrase: neighbours in order, with a common first word's spread over a quarter of all."""
    place = phrases[:, 0].copy()
    for i in range(1, phrases.shape[1]):
        place += phrases[:, i] >> np.uint64(2 * i)
    return (place >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(place), np.int32)


def _pair_hash(pairs: np.ndarray) -> np.ndarray:
    return arrays.mix(pairs[:, 0] * np.uint64(0x9E3779B97F4A7C15) + pairs[:, 1])


def _frequent(
    documents: DataFrame, length: int, least: int, seed: int, bits: int, words: HashFilter, pairs: HashFilter | None
) -> DataFrame:
    """(range, automaton) of the phrases of ``length`` words that occur ``least`` times."""

    def emit(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        phrases, counts = (np.concatenate(x) for x in zip(*found))
        phrases, counts = sorted_counts(phrases, counts)
        ranges = _ranges(phrases, bits)
        order = np.argsort(ranges, kind="stable")
        borders = np.flatnonzero(np.diff(ranges[order], prepend=-1, append=-1))
        parts = [order[a:b] for a, b in zip(borders, borders[1:])]
        automata = [CountAutomaton.from_sorted(phrases[part], counts[part]).to_bytes() for part in parts]
        numbers = pa.array([int(ranges[part[0]]) for part in parts], pa.int32())
        return pa.RecordBatch.from_arrays([numbers, pa.array(automata, pa.binary())], ["range", "automaton"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in arrays.slices(batches, "text", READ_AT_ONCE):
            text = _Words(batch, seed)
            usable = words.may_have(text.symbol)
            last = max(len(usable) - length + 1, 0)
            starts = text.piece[:last] == text.piece[length - 1 :]
            for i in range(length):
                starts &= usable[i : i + last]
            phrases = np.stack([text.symbol[i:][np.flatnonzero(starts)] for i in range(length)], axis=1)
            if pairs is not None:
                phrases = phrases[pairs.may_have(_pair_hash(phrases[:, :2]))]
                phrases = phrases[pairs.may_have(_pair_hash(phrases[:, 1:]))]
            found.append(sorted_counts(phrases, np.ones(len(phrases), np.int64)))
            size += len(found[-1][0])
            if size > GATHERED:
                yield emit(found)
                found, size = [], 0
        if size:
            yield emit(found)

    def unite(table: pa.Table) -> pa.Table:
        parts = [CountAutomaton.from_bytes(a.as_py()) for a in table["automaton"]]
        united = CountAutomaton.union(parts, least)
        automata = pa.array([united.to_bytes()] if united else [], pa.binary())
        return pa.table({"range": table["range"][: len(automata)], "automaton": automata})

    types = "range int, automaton binary"
    return saved(documents.mapInArrow(read, types).groupBy("range").applyInArrow(unite, types), f"phrases-{length}")


def _spelled(automata: DataFrame, length: int, bits: int) -> DataFrame:
    """(w1, w2, ..., a) of all phrases, with the hash of a pair and the ranges of a triple's two pairs."""
    symbols = [f"w{i + 1}" for i in range(length)]
    extra = ["pair"] if length == 2 else ["first_range", "rest_range"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton in batch.column("automaton"):
                phrases, counts = CountAutomaton.from_bytes(automaton.as_py()).phrases()
                columns = [pa.array(arrays.signed(np.ascontiguousarray(column))) for column in phrases.T]
                if length == 2:
                    columns.append(pa.array(arrays.signed(_pair_hash(phrases))))
                else:
                    columns += [pa.array(_ranges(part, bits)) for part in (phrases[:, :2], phrases[:, 1:])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*symbols, *extra, "a"])

    types = ", ".join(f"{c} {'int' if c.endswith('range') else 'bigint'}" for c in [*symbols, *extra, "a"])
    return automata.select("automaton").mapInArrow(read, types)


def _with_parts(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``first`` and ``rest``, the counts of a triple's first two and last two words."""
    asked = triples.select(
        "w1", "w2", "w3", "a", F.explode(F.array(F.col("first_range"), F.col("rest_range"))).alias("range")
    ).distinct()
    # A range that many triples ask for is looked up by several tasks.
    tasks = saved(asked.groupBy("range").agg(F.ceil(F.count("*") / LOOKUPS).cast("int").alias("tasks")), "lookups")
    asked = asked.join(tasks, "range").withColumn("task", F.pmod(F.xxhash64("w1", "w3"), "tasks").cast("int"))
    ready = pairs.join(tasks, "range").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))

    def look_up(wanted: pa.Table, automata: pa.Table) -> pa.Table:
        out = wanted.select(["w1", "w2", "w3", "a"])
        phrases = np.stack([out[c].to_numpy().view(np.uint64) for c in ("w1", "w2", "w3")], axis=1)
        found = np.zeros((2, len(out)), np.int64)
        for automaton in automata["automaton"]:
            whole = CountAutomaton.from_bytes(automaton.as_py())
            found += [whole.counts(phrases[:, :2]), whole.counts(phrases[:, 1:])]
        return out.append_column("first", pa.array(found[0])).append_column("rest", pa.array(found[1]))

    keys = ["range", "task"]
    answers = (
        asked.groupBy(*keys)
        .cogroup(ready.select(*keys, "automaton").groupBy(*keys))
        .applyInArrow(look_up, "w1 bigint, w2 bigint, w3 bigint, a bigint, first bigint, rest bigint")
    )
    return answers.groupBy("w1", "w2", "w3", "a").agg(F.max("first").alias("first"), F.max("rest").alias("rest"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down, exact for any count."""
    whole = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", whole(a) * whole(a) * F.lit(1_000_000).cast("decimal(7,0)"), whole(left) * whole(right))


def collocations(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = 10,
    covered: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two or three words in each language whose words belong together most.

    Texts, A-Z as a-z, are split into pieces at ``. , ; : ! ?`` and line breaks, and
    pieces into words at spaces and tabs.  Phrases count within pieces, overlaps
    included; those with at least ``least`` occurrences ``a`` are candidates.  A
    candidate cut in two parts with ``l`` and ``r`` occurrences scores
    ``10^6 * a * a // (l * r)``; its worst cut counts, the earlier of equal ones.  A pair
    is left out if a candidate triple has it in at least ``covered`` % of its places.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with ``n`` words in the language;
    ranks go by score, then ``a``, then phrase.  Null texts are empty and a null language
    is ``und``.  An empty table gives no rows.  Other columns of the input are not read.
    """
    rows = documents.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang")
    )
    for seed in count():
        words = saved(_count_words(rows, seed), "words")
        if words.groupBy("symbol").count().where("count > 1").isEmpty():
            break  # every symbol stands for one word
    sizes = saved(words.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = min(max(total // RANGE_PHRASES, 1).bit_length(), 20)
    words = saved(words.where(F.col("n") >= least).withColumnRenamed("n", "f"), "frequent-words")
    common = HashFilter(words, "symbol", WORD_BITS)

    pair_automata = _frequent(rows, 2, least, seed, bits, common, None)
    pairs = saved(_spelled(pair_automata, 2, bits), "pairs")
    triple_automata = _frequent(rows, 3, least, seed, bits, common, HashFilter(pairs, "pair", PAIR_BITS))
    triples = saved(_with_parts(_spelled(triple_automata, 3, bits), pair_automata), "triples")

    share = 100 * F.col("a")
    inside = triples.where(share >= covered * F.col("first")).select("w1", "w2").union(
        triples.where(share >= covered * F.col("rest")).select("w2", "w3")
    )
    pairs = pairs.drop("pair").join(inside.distinct(), ["w1", "w2"], "left_anti")

    def named(phrases: DataFrame, i: int) -> DataFrame:
        new = {"symbol": f"w{i}", "word": f"word{i}", "f": f"f{i}"} | ({"lang": "lang"} if i == 1 else {})
        return phrases.join(words.select(*(F.col(c).alias(name) for c, name in new.items())), f"w{i}")

    pairs = named(named(pairs, 1), 2)
    pairs = pairs.select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"),
        _score(F.col("a"), F.col("f1"), F.col("f2")).alias("score"),
    )
    triples = named(named(named(triples, 1), 2), 3)
    early, late = _score(F.col("a"), F.col("f1"), F.col("rest")), _score(F.col("a"), F.col("first"), F.col("f3"))
    triples = triples.select(
        "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
        F.when(early <= late, F.col("f1")).otherwise(F.col("first")).alias("l"),
        F.when(early <= late, F.col("rest")).otherwise(F.col("f3")).alias("r"),
        F.least(early, late).alias("score"),
    )
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each part of a language, then the best of those.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part")
    ranked = saved(pairs.unionByName(triples), "phrases").select("*", part)
    for keys in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)))
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
