"""Phrase counts and scores against a plain count, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from toxtally.llm import collocations as col
from toxtally.llm.count_automaton import CountAutomaton, sorted_counts

SCHEMA = "text string, lang string, phrase string, n int"


def _plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, out = defaultdict(Counter), []
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(
                tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)
            )
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in chosen.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        found = []
        for p in chosen.keys() - inside:
            score, cut = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [
            (lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)
        ]
    return sorted(out)


def _rows(n: int = 250) -> list[tuple]:
    rng = random.Random(2)
    words = "New new york city of of of the the cat sat naïve 日本 don't x".split()
    rows = []
    for _ in range(n):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in rng.choices(words, k=rng.choice([0, 4, 60])))
        rows.append((text + rng.choice(["", "new york city", "ice cream"]), rng.choice(["en", "en", "fr", "", None]), "x", 1))
    return [*rows, rows[0], (None, "en", "x", 1), ("ha " * 500, "xx", "x", 1), ("only a few words", "yy", "x", 1)]


@pytest.mark.parametrize("gathered,range_phrases,lookups", [(1 << 21, 1 << 21, 1 << 20), (50, 100, 7)])
def test_phrases_match_a_plain_count(spark, monkeypatch, gathered, range_phrases, lookups):
    monkeypatch.setattr(col, "GATHERED", gathered)
    monkeypatch.setattr(col, "RANGE_PHRASES", range_phrases)
    monkeypatch.setattr(col, "LOOKUPS", lookups)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", gathered > 50)
    rows = _rows()
    found = col.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _plain(rows, 10, 40)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table_and_rare_phrases(spark):
    assert col.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert col.collocations(spark.createDataFrame([("just once", "en", "x", 1)], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3])
def test_automaton_keeps_sums_and_shares_endings(length):
    rng = np.random.default_rng(length)
    shards = [sorted_counts(rng.integers(0, 9, (300, length)).astype(np.uint64), np.ones(300, np.int64)) for _ in range(3)]
    whole = CountAutomaton.union([CountAutomaton.from_bytes(CountAutomaton.from_sorted(*s).to_bytes()) for s in shards], 2)
    plain = Counter()
    for phrases, counts in shards:
        plain.update(dict(zip(map(tuple, phrases.tolist()), counts.tolist())))
    phrases, counts = whole.phrases()
    expected = sorted((p, n) for p, n in plain.items() if n >= 2)
    assert list(zip(map(tuple, phrases.tolist()), counts.tolist())) == expected
    asked = rng.integers(0, 12, (200, length)).astype(np.uint64)
    assert whole.counts(asked).tolist() == [dict(expected).get(tuple(p), 0) for p in asked.tolist()]


def test_equal_endings_are_one_state():
    phrases = np.array([[a, b, 7] for a in range(5) for b in range(5)], np.uint64)
    automaton = CountAutomaton.from_sorted(phrases, np.full(25, 3))
    assert [len(labels) for _, labels, _ in automaton.steps] == [5, 5, 1]
