"""SentencePiece ids against the library's own, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from toxtally.llm import pieces

ODD_TEXTS = [
    None, "", " ", "  two  spaces  ", "\t\r\n tab", "nul\x00byte", "▁mark▁", "<s>not control</s><unk><0x0A>",
    "é é ﬁ Ａ", "no\xa0break　wide", "﻿mark", "日本語の文章です。", "0123 45.67", "👍🏽 and ᚠ", " " * 40 + "x",
    "a" * 3000, "x" + " " * 2500 + "the end", "日本語の文章です" * 300,
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _random_texts(n: int) -> list[str]:
    rng = random.Random(4)
    letters = "abcde the   ing▁éñ日本語の😀\n\t0123<>_-=().,ST"
    return ["".join(rng.choices(letters, k=rng.choice([1, 5, 50, 400]))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    texts = [*ODD_TEXTS, *_random_texts(300)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(0, None, "again")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, decoded string")
    encoded = pieces.encode(docs.repartition(3), model_file)
    assert encoded.columns == ["doc_id", "decoded", "ids"]
    found = pieces.decode(encoded, model_file).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", num_threads=1)
        assert (r.ids, r.decoded) == (ids, library.decode(ids))


def test_broken_letters_and_control_ids_decode(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    lists = [[], [1, 306, 2], [0, 306], [3 + 0xE2, 3 + 0x82, 306], [3 + 0x20, 306], [259, 259]]
    found = pieces.decode(spark.createDataFrame([(x,) for x in lists], "ids array<int>"), model_file).collect()
    assert [r.decoded for r in found] == [library.decode(x) for x in lists]


def test_digests(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame([(1, "Some text.", "x"), (2, None, "y")], "doc_id int, text string, n_tokens string")
    found = pieces.digests(pieces.encode(docs, model_file), model_file).orderBy("doc_id").collect()
    ids = library.encode("Some text.")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(found[0]) == (1, len(ids), sha(",".join(map(str, ids))), sha("Some text."))
    assert tuple(found[1]) == (2, 0, sha(""), sha(""))


def test_empty_table(spark, model_file):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert pieces.digests(pieces.encode(docs, model_file), model_file).count() == 0
