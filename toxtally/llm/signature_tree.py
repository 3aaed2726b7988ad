"""Exact similarity links within one group of sets, found with a signature tree.

Each node of the tree holds the OR of its sets' token bitmaps and the range of
their sizes.  Two nodes are compared by the largest overlap that any of their
sets could have; pairs that cannot reach the threshold are dropped with all
sets below them, and so are pairs whose sets are all linked already.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
# Node pairs handled in one step.
STEP = 4096


class SignatureTree:
    def __init__(self, values: np.ndarray, offsets: np.ndarray, groups: np.ndarray, percent: int):
        """Sets are stretches of ``values``, sorted and distinct; ``groups`` tells which are linked already."""
        self.values, self.offsets, self.percent = values, offsets, percent
        sizes = np.diff(offsets)
        bits = 1 << int(np.clip(np.ceil(np.log2(max(2 * sizes.max(), 2))), 9, 14))
        maps = np.zeros((len(sizes), bits // 64), np.uint64)
        slot = (values & np.uint64(bits - 1)).astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        np.bitwise_or.at(maps, (owner, slot >> 6), np.uint64(1) << (slot & 63).astype(np.uint64))
        shared = sizes - np.bitwise_count(maps).sum(axis=1)  # tokens beyond one per bit
        self.levels = [(maps, sizes, sizes, shared)]
        while len(self.levels[-1][1]) > 1:
            maps, low, high, shared = self.levels[-1]
            at = np.arange(0, len(low), FAN_OUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, at, axis=0),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(shared, at),
                )
            )
        _, self.parent = np.unique(groups, return_inverse=True)
        firsts = np.unique(self.parent, return_index=True)[1]
        self.parent = firsts[self.parent].tolist()
        self.links: list[tuple[int, int]] = []

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _test(self, i: int, j: int) -> None:
        """Link two sets if they are similar enough and not linked yet."""
        a, b = self._root(i), self._root(j)
        if a == b:
            return
        x, y = (self.values[self.offsets[k] : self.offsets[k + 1]] for k in (i, j))
        both = np.concatenate([x, y])
        both.sort()
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        if 100 * common >= self.percent * (len(both) - common):
            self.parent[max(a, b)] = min(a, b)
            self.links.append((i, j))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        maps, low, high, shared = self.levels[level]
        fits = (100 * high[a] >= self.percent * low[b]) & (100 * high[b] >= self.percent * low[a])
        overlap = np.bitwise_count(maps[a] & maps[b]).sum(axis=1) + np.minimum(shared[a], shared[b])
        return fits & ((100 + self.percent) * overlap >= self.percent * (low[a] + low[b]))

    def _linked(self) -> list[np.ndarray]:
        """For every node, the group its sets are all in, or -1 and a number of its own."""
        low = high = np.array([self._root(i) for i in range(len(self.parent))])
        out = [low]
        for maps, *_ in self.levels[1:]:
            at = np.arange(0, len(low), FAN_OUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            out.append(np.where(low == high, low, -1 - np.arange(len(low))))
        return out

    def find(self) -> list[tuple[int, int]]:
        """Links that connect all sets which a chain of similar pairs connects."""
        n = len(self.parent)
        for i in range(1, n):  # near copies sort next to each other: most links are found here
            self._test(i - 1, i)
            self._test(0, i)
        top = len(self.levels) - 1
        stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        linked, known = self._linked(), len(self.links)
        while stack:
            level, a, b = stack.pop()
            if len(a) > STEP:
                stack.append((level, a[STEP:], b[STEP:]))
                a, b = a[:STEP], b[:STEP]
            if len(self.links) > known:
                linked, known = self._linked(), len(self.links)
            group = linked[level]
            apart = (group[a] != group[b]) | (group[a] < 0)
            a, b = a[apart], b[apart]
            fits = self._possible(level, a, b)
            a, b = a[fits], b[fits]
            if not level:
                for i, j in zip(a.tolist(), b.tolist()):
                    if i < j:
                        self._test(i, j)
            elif len(a):
                child = np.arange(FAN_OUT)
                x = (a[:, None, None] * FAN_OUT + child[:, None]) + 0 * child
                y = (b[:, None, None] * FAN_OUT + child) + 0 * child[:, None]
                below = len(self.levels[level - 1][1])
                keep = (x < below) & (y < below) & (x <= y)
                stack.append((level - 1, x[keep], y[keep]))
        return self.links
