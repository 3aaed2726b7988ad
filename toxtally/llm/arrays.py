"""Vectorised text helpers shared by the operators: batches, word hashes, k-grams.

Texts arrive in Arrow batches.  Words are hashed straight from the UTF-8
bytes with prefix sums of a polynomial hash, so no Python object is made per
word.  Hashes are 64-bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; bounds the temporary arrays of one step.
BLOCK = 1 << 21
# Bytes of text handed to an operator at once.
SLICE = 1 << 23

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        def series(base: int) -> np.ndarray:
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        _powers, _inverses = series(_MULTIPLIER), series(pow(_MULTIPLIER, -1, 1 << 64))
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(is_word) -> np.ndarray:
    """A hash value per byte: 0 outside words, A-Z as a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    table[65:91] = table[97:123]
    table[[b for b in range(256) if not is_word(b)]] = 0
    return table


# Letters, digits and every non-ASCII byte.
ALNUM = byte_values(lambda b: b >= 128 or 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)
# Everything but ASCII white space.
NON_SPACE = byte_values(lambda b: b != 32 and not 9 <= b <= 13)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, whole rows only."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(sizes):
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def id_slices(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` entries of its list column ``ids``, whole rows only."""
    ends = batch.column("ids").offsets.to_numpy()[1:]
    at = 0
    while at < len(batch):
        base = ends[at - 1] if at else ends[0] - len(batch.column("ids")[0])
        to = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null counts as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word.

    A word is a maximal run of bytes with a value; it never crosses texts.
    """
    hashes, starts, lo, n = [], [], 0, len(data)
    while lo < n:
        hi = min(lo + BLOCK, n)
        while hi < n:  # end the block between two words
            gaps = np.flatnonzero(values[data[lo:hi]] == 0)
            if len(gaps):
                hi = lo + int(gaps[-1]) + 1
                break
            hi = min(hi + BLOCK, n)
        value = values[data[lo:hi]]
        inside = value != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)] - lo
        first[borders] = inside[borders]
        at = np.flatnonzero(first)
        powers, inverses = _grow_powers(hi - lo)
        sums = np.cumsum(value * powers[: hi - lo], dtype=np.uint64)
        if len(at):
            before = np.where(at > 0, sums[at - 1], np.uint64(0))
            hashes.append(mix(np.diff(before, append=sums[-1:]) * inverses[at]))
            starts.append(at + lo)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets).astype(np.int64)


def grams(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` words; entry ``i`` covers words ``i`` to ``i + k - 1``.

    Runs may cross texts; :func:`room` tells which do not.
    """
    n = max(len(words) - k + 1, 0)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_MULTIPLIER) + words[j : j + n]
    return mix(total)


def room(firsts: np.ndarray) -> np.ndarray:
    """For each word, how many words its text still has from there on."""
    counts = np.diff(firsts)
    return np.repeat(firsts[1:], counts) - np.arange(firsts[-1])


def signed(x: np.ndarray) -> np.ndarray:
    """Hashes as Spark's 64-bit integers."""
    return x.view(np.int64)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` entries, in linear time."""
    n = len(x)
    if n < width:
        return x[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[:n] = x
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def list_array(counts: np.ndarray, values) -> pa.ListArray:
    """A list column from the number of entries of each row and all entries."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values) if isinstance(values, np.ndarray) else values)
