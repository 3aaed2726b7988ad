"""Byte-pair merges for many words at once.

Every word takes its best merge in the same numpy step, so the cost of a
step is shared by all words of a batch.  Covers words of Latin letters (ASCII
and Latin-1), which normalisation only lower-cases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words this module encodes, with at most one closing full stop or comma.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"

_NONE = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies use for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordMerges:
    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.final = np.array([vocabulary[c + suffix] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Token ids of words that match :data:`PLAIN_WORD`."""
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        lower = pc.utf8_lower(words)
        stops = pc.match_substring_regex(lower, "[.,]$").to_numpy(zero_copy_only=False)
        offsets = np.frombuffer(lower.buffers()[1], np.int32)[lower.offset : lower.offset + len(lower) + 1].astype(np.int64)
        data = np.frombuffer(lower.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        ends = offsets[1:] - offsets[0]
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        closing = (ends - 2)[stops]  # the last letter before a stop ends a word of its own
        symbols[closing] = self.final[data[closing]]
        firsts = np.zeros(len(symbols), bool)
        firsts[offsets[:-1] - offsets[0]] = True
        firsts[closing + 1] = True

        word = np.cumsum(firsts) - 1
        after = np.append(firsts[1:], True)  # no merge across a word's end
        ranks = np.where(after, _NONE, self._rank(symbols, np.append(symbols[1:], 0)))
        done_words, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            finished = best == _NONE
            done_words.append(word[finished])
            done_symbols.append(symbols[finished])
            at = np.flatnonzero((ranks == best) & ~finished)
            at = at[np.diff(word[at], prepend=-1) != 0]  # the leftmost in each word
            symbols = symbols.copy()
            symbols[at] = self.merged[ranks[at]]
            keep = ~finished
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            changed = place[at]
            before = changed[changed > 0] - 1
            touched = np.concatenate([changed, before])
            right = np.minimum(touched + 1, max(len(word) - 1, 0))
            same = (right > touched) & (word[right] == word[touched])
            ranks[touched] = np.where(same, self._rank(symbols[touched], symbols[right]), _NONE)
        all_words, all_symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(all_words, kind="stable")
        counts = np.bincount(all_words, minlength=int(firsts.sum()))
        per_string = np.add.reduceat(counts, np.cumsum(firsts)[offsets[:-1] - offsets[0]] - 1)
        out = np.zeros(len(words) + 1, np.int32)
        np.cumsum(per_string, out=out[1:])
        return pa.ListArray.from_arrays(pa.array(out), pa.array(all_symbols[order]))
