"""SentencePiece BPE encoding and decoding by merge rounds over flat arrays.

A text is cut wherever two neighbouring letters stand side by side in no piece of
the vocabulary, which no merge can cross; mostly that is before each space.  Each
distinct stretch is encoded once, all new ones of a batch together: in every round
each stretch makes its best merge, the leftmost of equal ones, and arrays shrink to
the symbols of stretches that have a merge left.  Very long stretches would need as
many rounds as they have letters and take their merges from a queue instead.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from toxtally.llm import arrays

# The vocabulary's letter for a space.
SPACE = "▁"
# What an unknown id is decoded to.
UNKNOWN = " ⁇ "
# Letters of a stretch from which on its merges come from a queue.
LONG = 2048
# Distinct stretches whose ids a task remembers between batches.
REMEMBERED = 1 << 18
# Bytes of text encoded, and ids decoded, in one go; bounds a task's temporary arrays.
ENCODED_AT_ONCE = 1 << 20
DECODED_AT_ONCE = 1 << 18

_NONE = np.iinfo(np.int32).max


def _one_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_per_byte", _one_per_byte)


class PieceTable:
    """Ids, merges and texts of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        if processor.normalize(" Ａ  ") != f"{SPACE * 2}Ａ{SPACE * 2}":
            raise ValueError("the model changes texts before it encodes them")
        count = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(count)]
        is_byte = [processor.is_byte(i) for i in range(count)]
        is_control = [processor.is_control(i) for i in range(count)]
        ordinary = {
            name: i for i, name in enumerate(names) if not (is_byte[i] or is_control[i] or processor.is_unknown(i))
        }
        self.count = count
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        # Single letters, by code point; others are spelled in bytes.
        self.letters = np.arange(0x110000, dtype=np.int32) + count
        # A merge is any pair of symbols that make up a piece; equal scores have equal ranks.
        _, ranks = np.unique([-processor.get_score(i) for i in range(count)], return_inverse=True)
        merges, neighbours, self.joined = [], set(), np.zeros((256, 256), bool)
        for name, i in ordinary.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
            raw = np.frombuffer(name.replace(SPACE, " ").encode(), np.uint8)
            self.joined[raw[:-1], raw[1:]] = True
            neighbours.update(zip(name, name[1:]))
            for k in range(1, len(name)):
                if name[:k] in ordinary and name[k:] in ordinary:
                    merges.append((ordinary[name[:k]] << 32 | ordinary[name[k:]], ranks[i], i))
        self.joined[:, 0x80:0xC0] = True  # never cut inside a letter
        keys, ranks, made = (np.array(column, np.int64) for column in zip(*sorted(merges)))
        self.keys, self.ranks, self.made = keys, ranks.astype(np.int32), made.astype(np.int32)
        self.neighbours = np.array(sorted(ord(a) << 32 | ord(b) for a, b in neighbours), np.int64)

        texts = [name.replace(SPACE, " ").encode() for name in names]
        for i in range(count):
            if is_byte[i]:
                texts[i] = bytes([int(names[i][3:5], 16)])
            elif processor.is_unknown(i):
                texts[i] = UNKNOWN.encode()
            elif is_control[i]:
                texts[i] = b""
        # Behind them, the same without the space that encoding puts before a text.
        self.texts = pa.array(texts + [t[1:] if names[i][0] == SPACE else t for i, t in enumerate(texts)], pa.binary())
        self.is_control = np.array(is_control)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair among the merges, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = self._find(left, right)
        return np.where(at < 0, _NONE, self.ranks[at])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of whole texts."""
        texts = pc.replace_substring(texts, SPACE, " ")
        texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
        data, offsets = arrays.utf8(texts)
        starts = np.ones(len(data), bool)
        starts[1:] = ~self.joined[data[:-1], data[1:]]
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        cuts = np.flatnonzero(starts)
        borders = pa.py_buffer(np.append(cuts, len(data)).astype(np.int32))
        stretches = pa.StringArray.from_buffers(len(cuts), borders, pa.py_buffer(data))
        ids = self._encode_stretches(stretches)
        ends = ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values)

    def _encode_stretches(self, stretches: pa.StringArray) -> pa.ListArray:
        distinct = stretches.dictionary_encode()
        new = distinct.dictionary.filter(pc.invert(pc.is_in(distinct.dictionary, self.known)))
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = distinct.dictionary
        if len(new):
            long = pc.greater_equal(pc.utf8_length(new), LONG)
            short, queued = new.filter(pc.invert(long)), new.filter(long)
            by_queue = pa.array([self._merge_by_queue(self._symbols(s)) for s in queued.to_pylist()], pa.list_(pa.int32()))
            self.known = pa.concat_arrays([self.known, short, queued])
            self.known_ids = pa.concat_arrays([self.known_ids, self._merge_in_rounds(short), by_queue])
        return self.known_ids.take(pc.index_in(distinct.dictionary, self.known).take(distinct.indices))

    def _symbols(self, text: str) -> np.ndarray:
        return self.letters[np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), np.uint32)]

    def _merge_in_rounds(self, stretches: pa.StringArray) -> pa.ListArray:
        """Ids of many stretches; every round makes one merge in each."""
        symbols = self._symbols("".join(stretches.to_pylist()))
        sizes = pc.utf8_length(stretches).to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(symbols))
        # Where no piece has two letters side by side, a new word starts.
        codes = np.where(symbols >= self.count, symbols - self.count, 0).astype(np.int64)
        known = symbols < self.count
        codes[known] = self._code_points[symbols[known]]
        pair = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pair), len(self.neighbours) - 1)
        apart = (self.neighbours[at] != pair) | (owner[1:] != owner[:-1])
        word = np.concatenate([np.zeros(min(len(symbols), 1), np.int64), np.cumsum(apart)])
        ranks = np.full(len(symbols), _NONE, np.int32)
        ranks[:-1] = np.where(apart, _NONE, self._rank(symbols[:-1], symbols[1:]))

        done_places, done_symbols = [place[:0]], [symbols[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            finished = best == _NONE
            done_places.append(place[finished])
            done_symbols.append(symbols[finished])
            at = np.flatnonzero((ranks == best) & ~finished)
            at = at[np.diff(word[at], prepend=-1) != 0]  # the leftmost in each word
            symbols[at] = self.made[self._find(symbols[at], symbols[at + 1])]
            keep = ~finished
            keep[at + 1] = False
            now = np.cumsum(keep) - 1
            symbols, word, ranks, place = symbols[keep], word[keep], ranks[keep], place[keep]
            changed = now[at]
            touched = np.concatenate([changed, changed[changed > 0] - 1])
            right = np.minimum(touched + 1, max(len(word) - 1, 0))
            same = (right > touched) & (word[right] == word[touched])
            ranks[touched] = np.where(same, self._rank(symbols[touched], symbols[right]), _NONE)
        places, symbols = np.concatenate(done_places), np.concatenate(done_symbols)
        order = np.argsort(places)
        ids, lengths = self._spelled(symbols[order])
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
        firsts = np.searchsorted(owner[places[order]], np.arange(len(sizes) + 1))
        return pa.ListArray.from_arrays(pa.array(ends[firsts], pa.int32()), pa.array(ids, pa.int32()))

    @property
    def _code_points(self) -> np.ndarray:
        """The code point of each piece that is one letter."""
        if not hasattr(self, "_points"):
            self._points = np.zeros(self.count, np.int64)
            single = np.flatnonzero(self.letters < self.count)
            self._points[self.letters[single]] = single
        return self._points

    def _merge_by_queue(self, symbols: np.ndarray) -> np.ndarray:
        """Ids of one stretch of any length, best merge first."""
        at = self._find(symbols[:-1], symbols[1:])
        queue = [(int(self.ranks[m]), i, int(m), i + 1) for i, m in enumerate(at) if m >= 0]
        heapq.heapify(queue)
        merges = dict(zip(self.keys.tolist(), range(len(self.keys))))
        ranks, made = self.ranks.tolist(), self.made.tolist()
        values = symbols.tolist()
        after = [*range(1, len(values)), -1]
        before = [*range(-1, len(values) - 1)]
        keys = self.keys
        while queue:
            _, i, m, j = heapq.heappop(queue)
            if after[i] != j or values[i] < 0 or values[i] << 32 | values[j] != keys[m]:
                continue  # one of the two has been merged since
            values[i], values[j] = made[m], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                m = merges.get(values[a] << 32 | values[b], -1) if a >= 0 and b >= 0 else -1
                if m >= 0:
                    heapq.heappush(queue, (ranks[m], a, m, b))
        left = np.array(values, np.int64)
        return self._spelled(left[left >= 0])[0]

    def _spelled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids with unknown letters in bytes, and how many each symbol gives."""
        unknown = np.flatnonzero(symbols >= self.count)
        lengths = np.ones(len(symbols), np.int64)
        if not len(unknown):
            return symbols.astype(np.int32), lengths
        spelled = [chr(c).encode() for c in (symbols[unknown] - self.count).tolist()]
        lengths[unknown] = [len(s) for s in spelled]
        ids = np.repeat(symbols, lengths)
        ids[np.repeat(symbols >= self.count, lengths)] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids.astype(np.int32), lengths

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids."""
        offsets = ids.offsets.to_numpy().astype(np.int64)
        flat = ids.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        said = np.append(np.flatnonzero(~self.is_control[flat]), len(flat))
        first = said[np.searchsorted(said, offsets[:-1])]
        names = flat.copy()
        names[first[first < offsets[1:]]] += self.count
        parts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.texts.take(pa.array(names)))
        texts = pc.binary_join(parts, b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that spell half a letter
            return pa.array([t.decode(errors="one_per_byte") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()  # shipped with the job: executors need no such file


def _types(df: DataFrame, columns: list[str]) -> str:
    return "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in columns)


def encode(documents: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Replace the text of every document by ``ids``, its token ids.

    Equals the library's own encoding without begin and end ids, for BPE models that
    leave texts as they are.  Null and empty texts have no ids.  Every row is
    returned, repeated rows too, with all other columns; one named ``ids`` is replaced.
    """
    model = _model(model_file)
    kept = [c for c in documents.columns if c not in (text, "ids")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text, ENCODED_AT_ONCE):
            ids = piece_table(model).encode(pc.fill_null(batch.column(text), ""))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), ids], [*kept, "ids"])

    return documents.select(*kept, text).mapInArrow(read, f"{_types(documents, kept)}ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; null ids give an empty one.

    Control ids say nothing, and bytes that are no letter become U+FFFD each.
    All columns stay; one named ``decoded`` is replaced.
    """
    model = _model(model_file)
    kept = [c for c in encoded.columns if c != "decoded"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.id_slices(batch, DECODED_AT_ONCE):
                texts = piece_table(model).decode(part.column("ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.select(*kept).mapInArrow(read, f"{_types(encoded, kept)}decoded string")


def digests(encoded: DataFrame, model_file: str) -> DataFrame:
    """Replace ``ids`` by their number and by SHA-256 digests of the ids and of the decoded text.

    Ids are hashed as decimal numbers joined by commas.  The decoded texts never
    leave the task that makes them.  Columns named like the new ones are replaced.
    """
    model = _model(model_file)
    new = ("n_tokens", "ids_sha256", "decoded_sha256")
    kept = [c for c in encoded.columns if c not in ("ids", *new)]

    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.id_slices(batch, DECODED_AT_ONCE):
                ids = part.column("ids")
                offsets = pc.subtract(ids.offsets, ids.offsets[0])
                numbers = pa.ListArray.from_arrays(offsets, ids.flatten().cast(pa.string()))
                counts = pa.array(np.diff(offsets.to_numpy()), pa.int64())
                columns = [counts, digest(pc.binary_join(numbers, ",")), digest(piece_table(model).decode(ids))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], [*kept, *new])

    return encoded.select(*kept, "ids").mapInArrow(
        read, f"{_types(encoded, kept)}n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
