"""Word use of sources against a plain count, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from toxtally.llm import source_divergence as sd

SCHEMA = "text string, lang string, source string, value string, rank int"


def _plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        sources[lang].add(source)
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    out = []
    for lang, names in sources.items():
        terms = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in terms}

        usual = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in terms), o.encode()) for o in names if o != s]
            words = [(usual[t] - own[s][t], t.encode()) for t in terms if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(out)


def _rows(n: int = 300) -> list[tuple]:
    rng = random.Random(8)
    vocabulary = [*"the The of naïve 日本 ﬁ and or not is are was".split(), *(f"w{chr(97 + i)}" for i in range(26))]
    rows = []
    for i in range(n):
        source = rng.choice(["s1", "s2", "s3", "s4", "é", "S1", None])
        words = rng.choices(vocabulary[: 10 + 4 * len(source or "")], k=rng.choice([0, 3, 40]))
        rows.append((rng.choice([" ", "-", "9"]).join(words), rng.choice(["en", "en", "fr", None]), source, "x", 1))
    return [*rows, rows[0], (None, "en", "quiet", "x", 1), ("", "xx", "only", "x", 1), ("few words", "xx", "other", "x", 1)]


@pytest.mark.parametrize("sources,columns,words", [(64, 2048, 8192), (2, 8, 5)])
def test_every_pair_and_word_matches_a_plain_count(spark, monkeypatch, sources, columns, words):
    monkeypatch.setattr(sd, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(sd, "BLOCK_WORDS", words)
    monkeypatch.setattr(sd, "COLUMNS", columns)
    monkeypatch.setattr(sd, "_block_sums", _with_columns(columns))
    rows = _rows()
    found = sd.source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=6, top=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == _plain(rows, 6, 7)


def _with_columns(columns: int):
    """The block sums with matrices of a given width, also in worker processes."""
    sums = sd._block_sums

    def narrow(table):
        sd.COLUMNS = columns
        return sums(table)

    return narrow


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
