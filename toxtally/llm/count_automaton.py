"""A weighted acyclic automaton that maps phrases of one length to their counts.

Paths from the start spell the phrases; each edge of the last step carries the count.
It is built from sorted phrases, last words first: a state is finished once all
phrases through it are read, and takes the place of an equal one if there is any, so
that phrases with the same endings and counts share them.
"""

from __future__ import annotations

import io

import numpy as np

_EDGE = np.dtype([("label", "<i4"), ("out", "<i8")])


def sorted_counts(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in order, one per row, with the sum of their counts."""
    if not len(phrases):
        return phrases, counts
    order = np.lexsort(phrases.T[::-1])
    phrases, counts = phrases[order], counts[order]
    first = np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1))
    return phrases[first], np.add.reduceat(counts, np.flatnonzero(first))


class CountAutomaton:
    def __init__(self, labels: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``steps`` holds, from the start on, where each state's edges begin, their labels and where they lead."""
        self.labels, self.steps = labels, steps

    @classmethod
    def from_sorted(cls, phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """Build from distinct sorted phrases, at least one, each a row of 64-bit words."""
        labels = np.unique(phrases)
        codes, out, steps = np.searchsorted(labels, phrases), counts, []
        for depth in reversed(range(phrases.shape[1])):
            edges = np.empty(len(codes), _EDGE)
            edges["label"], edges["out"] = codes[:, depth], out
            changes = (codes[1:, :depth] != codes[:-1, :depth]).any(axis=1)
            borders = np.concatenate([[0], np.flatnonzero(changes) + 1, [len(codes)]])
            raw, size, register = edges.tobytes(), _EDGE.itemsize, {}
            ends = (borders * size).tolist()
            out = np.array([register.setdefault(raw[a:b], len(register)) for a, b in zip(ends, ends[1:])], np.int64)
            starts = np.cumsum([0, *(len(state) // size for state in register)])
            distinct = np.frombuffer(b"".join(register), _EDGE)
            steps.append((starts, distinct["label"].astype(np.int64), distinct["out"].astype(np.int64)))
            codes = codes[borders[:-1], :depth]
        return cls(labels, steps[::-1])

    @classmethod
    def union(cls, parts: list[CountAutomaton], least: int = 1) -> CountAutomaton | None:
        """All phrases of the parts whose summed counts reach ``least``; None if there are none."""
        phrases, counts = zip(*(part.phrases() for part in parts))
        phrases, counts = sorted_counts(np.concatenate(phrases), np.concatenate(counts))
        kept = counts >= least
        return cls.from_sorted(phrases[kept], counts[kept]) if kept.any() else None

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Every phrase in order, one per row, and its count."""
        state, columns = np.zeros(1, np.int64), []
        for starts, codes, out in self.steps:
            sizes = starts[state + 1] - starts[state]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[state] - ends + sizes, sizes)
            columns = [np.repeat(column, sizes) for column in columns] + [self.labels[codes[at]]]
            state = out[at]
        return np.stack(columns, axis=1), state

    def counts(self, phrases: np.ndarray) -> np.ndarray:
        """The count of each phrase; 0 for those that no path spells."""
        codes = np.minimum(np.searchsorted(self.labels, phrases), len(self.labels) - 1)
        known = (self.labels[codes] == phrases).all(axis=1)
        state = np.zeros(len(phrases), np.int64)
        for (starts, edges, out), code in zip(self.steps, codes.T):
            keys = np.repeat(np.arange(len(starts) - 1), np.diff(starts)) << 32 | edges
            wanted = np.where(known, state, 0) << 32 | code
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = known & (keys[at] == wanted)
            state = out[at]
        return np.where(known, state, 0)

    def to_bytes(self) -> bytes:
        """All arrays, with numbers as short as they can be."""
        file = io.BytesIO()
        np.save(file, self.labels)
        for array in (array for step in self.steps for array in step):
            np.save(file, array.astype(np.min_scalar_type(array.max())))
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        file, arrays = io.BytesIO(data), []
        labels = np.load(file)
        while file.tell() < len(data):
            arrays.append(np.load(file).astype(np.int64))
        return cls(labels, list(zip(arrays[::3], arrays[1::3], arrays[2::3])))
