"""BPE encoding and decoding, with tree concatenation for long unsplit text.

White space ends a token, so a text is the sequence of its white-space
separated strings; each distinct one is encoded once and the results are put
together by columnar look-ups.

A string without white space can be very long (encoded data, some scripts).
Beyond :data:`LONG` characters its words are cut into pieces that Spark encodes
in parallel.  Neighbouring pieces are then joined pairwise: a window around the
join is encoded again and grown until it starts and ends with the tokens that
the two sides have there.  Merges apply in a fixed order, so a token sequence is
the encoding of its text exactly if every two neighbours are, and the joined
sequence equals what encoding in one go gives.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from toxtally.llm import arrays, merges

# Characters without white space from which on a string is cut into pieces.
LONG = 4096
# Characters of a piece.
PIECE = 2048
# Distinct strings whose tokens a task remembers between batches.
REMEMBERED = 1 << 18
# Bytes of text encoded, and tokens decoded, in one go; bounds a task's temporary arrays.
ENCODED_AT_ONCE = 1 << 20
DECODED_AT_ONCE = 1 << 18

_NO_SPACE_RUN = r"[^ \t\n\x0B\f\r]{%d}"


@lru_cache(maxsize=2)
def token_names(definition: str) -> pa.StringArray:
    """The name of each token id; all that decoding needs."""
    parts = json.loads(definition)
    vocabulary = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    names = np.full(max(vocabulary.values()) + 1, "", object)
    names[list(vocabulary.values())] = list(vocabulary)
    return pa.array(names, pa.string())


class Codec:
    """A tokenizer definition with end-of-word marks, and its pieces."""

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        parts = json.loads(definition)
        self.suffix = parts["model"]["end_of_word_suffix"] or ""
        parts["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(parts))  # for text that goes on after its end
        self.merges = merges.WordMerges(parts["model"]["vocab"], parts["model"]["merges"], self.suffix)
        self.names = np.array(token_names(definition).to_pylist(), object)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)")
        self.special_ids = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def encode_strings(self, strings: pa.StringArray) -> pa.ListArray:
        """Token ids of strings without white space, each distinct one encoded once."""
        distinct = strings.dictionary_encode()
        new = distinct.dictionary.filter(pc.invert(pc.is_in(distinct.dictionary, self.known)))
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = distinct.dictionary
        if len(new):
            plain = pc.match_substring_regex(new, merges.PLAIN_WORD)
            words, others = new.filter(plain), new.filter(pc.invert(plain))
            encoded = [x.ids for x in self.whole.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
            self.known = pa.concat_arrays([self.known, words, others])
            self.known_ids = pa.concat_arrays(
                [self.known_ids, self.merges.encode(words), pa.array(encoded, pa.list_(pa.int32()))]
            )
        return self.known_ids.take(pc.index_in(distinct.dictionary, self.known).take(distinct.indices))

    def encode_texts(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of whole texts."""
        strings = pc.ascii_split_whitespace(texts)
        ids = self.encode_strings(strings.flatten())
        ends = ids.offsets.take(strings.offsets) if strings.offsets[0].as_py() == 0 else None
        return pa.ListArray.from_arrays(ends.cast(pa.int32()), ids.values)

    def encode_piece(self, word: str, last: bool) -> list[int]:
        """Token ids of a stretch of one word, in the vocabulary's letters."""
        return [t.id for t in (self.whole if last else self.inner).model.tokenize(word)]

    def join(self, left: list[int], right: list[int], last: bool) -> list[int]:
        """The encoding of two neighbouring stretches of one word from their own encodings."""
        k = 1
        while True:
            a, b = left[-k:], right[:k]
            ends = last and k >= len(right)
            text = "".join(self.names[a + b])
            window = self.encode_piece(text.removesuffix(self.suffix) if ends else text, ends)
            agrees_left = k >= len(left) or window[0] == a[0]
            agrees_right = k >= len(right) or window[-1] == b[-1]
            if agrees_left and agrees_right:
                return left[:-k] + window + right[k:]
            k *= 2

    def join_all(self, pieces: list[list[int]], last: bool = True) -> list[int]:
        """Join the pieces of a word as a tree, neighbours first."""
        while len(pieces) > 1:
            pieces = [
                self.join(pieces[i], pieces[i + 1], last and i + 2 >= len(pieces))
                if i + 1 < len(pieces)
                else pieces[i]
                for i in range(0, len(pieces), 2)
            ]
        return pieces[0] if pieces else []

    def cut(self, text: str) -> Iterator[tuple[str, int, bool]]:
        """A text as stretches to encode: (stretch, word or -1, last of its word).

        Word -1 is ordinary text, or a special token; other stretches are parts
        of a word longer than a piece, already normalised.
        """
        at, word = 0, 0
        for run in re.finditer(r"[^ \t\n\x0b\x0c\r]{%d,}" % LONG, text):
            if text[at : run.start()].strip(" \t\n\x0b\x0c\r"):
                yield text[at : run.start()], -1, True
            at, inside = run.end(), 0
            for mark in [*self.special.finditer(run[0]), None]:
                plain = run[0][inside : mark.start() if mark else None]
                for piece, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(plain)):
                    word += 1
                    for i in range(0, len(piece), PIECE):
                        yield piece[i : i + PIECE], word, i + PIECE >= len(piece)
                if mark:
                    yield mark[0], -1, True
                    inside = mark.end()
        if text[at:].strip(" \t\n\x0b\x0c\r"):
            yield text[at:], -1, True


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()  # shipped with the job: executors need no such file


def encode(documents: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Replace the text of every document by ``ids``, its token ids.

    Equals the tokenizer's own encoding without added start and end tokens.
    Null and empty texts have no ids.  Every row is returned, repeated rows
    too; a column named ``ids`` is replaced.
    """
    definition = _definition(tokenizer_file)
    kept = [c for c in documents.columns if c not in (text, "ids")]
    types = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text, ENCODED_AT_ONCE):
            ids = codec(definition).encode_texts(pc.fill_null(batch.column(text), ""))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), ids], [*kept, "ids"])

    is_long = F.coalesce((F.length(text) >= LONG) & F.col(text).rlike(_NO_SPACE_RUN % LONG), F.lit(False))
    rows = documents.select(*kept, text)
    short = rows.where(~is_long).mapInArrow(read, f"{types}ids array<int>")
    return short.unionByName(_encode_long(rows.where(is_long), definition, text, kept))


def _encode_long(documents: DataFrame, definition: str, text: str, kept: list[str]) -> DataFrame:
    """Documents with long unsplit strings: pieces encoded by any task, then joined for each document."""
    stretches = "array<struct<at:int,stretch:string,word:int,last:boolean>>"

    @F.udf(stretches)
    def cut(value: str):
        pieces = list(codec(definition).cut(value)) or [("", -1, True)]  # a text of white space keeps its row
        return [(i, *x) for i, x in enumerate(pieces)]

    @F.pandas_udf("array<int>")
    def encode_stretch(stretch: pd.Series, word: pd.Series, last: pd.Series) -> pd.Series:
        own = codec(definition)
        return pd.Series(
            [
                own.encode_piece(s, end) if w >= 0 else own.whole.encode(s, add_special_tokens=False).ids
                for s, w, end in zip(stretch, word, last)
            ]
        )

    @F.udf("array<int>")
    def joined(parts):
        own, ids, word, pieces = codec(definition), [], -1, []
        for part in [*parts, None]:
            if pieces and (part is None or part["word"] != word):
                ids += own.join_all(pieces)
                pieces = []
            if part is not None:
                word = part["word"]
                if word < 0:
                    ids += part["ids"]
                else:
                    pieces.append(part["ids"])
        return ids

    row = F.struct(*kept) if kept else F.struct(F.lit(0).alias("none"))
    parts = (
        documents.select(F.monotonically_increasing_id().alias("row_key"), row.alias("row"), cut(text).alias("cut"))
        .select("row_key", F.posexplode("cut").alias("n", "c"), "row")
        .select("row_key", F.when(F.col("n") == 0, F.col("row")).alias("row"), "c.*")
        .repartition(F.col("row_key"), F.col("at"))
        .withColumn("ids", encode_stretch("stretch", "word", "last"))
    )
    whole = parts.groupBy("row_key").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.sort_array(F.collect_list(F.struct("at", "word", "ids"))).alias("parts"),
    )
    return whole.select(*(F.col("row")[c].alias(c) for c in kept), joined("parts").alias("ids"))


def _decoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Parts of the batches with the text of each row's ids."""
    for batch in batches:
        for part in arrays.id_slices(batch, DECODED_AT_ONCE):
            ids = part.column("ids")
            names = token_names(definition).take(ids.flatten())
            offsets = pc.subtract(ids.offsets, ids.offsets[0])
            yield part, pc.binary_join(pa.ListArray.from_arrays(offsets, names), " ")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``: the tokens of ``ids`` joined by spaces, as a tokenizer without a decoder does."""
    definition = _definition(tokenizer_file)
    kept = [c for c in encoded.columns if c != "decoded"]
    types = "".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}, " for c in kept)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _decoded(batches, definition):
            yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.select(*kept).mapInArrow(read, f"{types}decoded string")


def digests(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` by their number and by SHA-256 digests of the ids and of the decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers.  The decoded
    texts never leave the task that makes them.
    """
    definition = _definition(tokenizer_file)
    new = ("n_tokens", "ids_sha256", "decoded_sha256")
    kept = [c for c in encoded.columns if c not in ("ids", *new)]
    types = "".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}, " for c in kept)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _decoded(batches, definition):
            ids = part.column("ids")
            ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            flat = ids.flatten().to_numpy().astype("<u4")
            hashes = [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
            said = [hashlib.sha256(t.as_buffer()).hexdigest() for t in texts]
            counts = pa.array(np.diff(ends), pa.int64())
            columns = [*(part.column(c) for c in kept), counts, pa.array(hashes, pa.string()), pa.array(said, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *new])

    return encoded.select(*kept, "ids").mapInArrow(
        read, f"{types}n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
