"""External induced sorting: suffix order and common prefixes of text on disk.

The suffixes of a string are sorted by induction.  Those that start a rising
run after a falling one are sorted first, by recursion on a string of half
the length or less, until that is short enough for memory.  From their order a queue derives all others: taking
the smallest suffix out tells where the suffix one letter longer belongs, and
that one goes into the queue in turn.  One pass goes up and one down.

Letters leave the queue in order and entries of one letter in the order in which
they came, so the queue is a row of files, one for each range of letters; memory
holds one range at a time.  Numpy handles as many entries at once as cannot
influence each other.

Prefixes shared with the neighbour are compared once the order is known.  Where
the letters before two neighbours are equal, these lead to two more neighbours
that share one letter more, so only the other places are compared.
"""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np

# Most entries of a range of several letters, and of one numpy step.
RANGE = 1 << 16
# Entries that all ranges keep in memory before they go to disk.
IN_MEMORY = 1 << 18

# Letters of a string that is ranked in memory instead of by another round of induction.
SMALL = 1 << 23

_FAR = np.iinfo(np.int64).max
# A queue entry is one integer: the key, and the suffix in the lower bits.
_KEY = 32
_SUFFIX = (1 << _KEY) - 1


class _Tape:
    """Integers, or rows of ``columns`` of them, appended in order; on disk once told so."""

    def __init__(self, folder: str, *columns: int):
        self.folder, self.columns, self.parts, self.rows = folder, columns, [], 0
        self.path, self.saved, self.taken = None, 0, 0

    def append(self, rows: np.ndarray) -> None:
        if len(rows):
            self.parts.append(rows)
            self.rows += len(rows)

    def spill(self) -> None:
        if self.parts:
            if self.path is None:
                handle, self.path = tempfile.mkstemp(dir=self.folder)
                os.close(handle)
            with open(self.path, "ab") as f:
                for rows in self.parts:
                    f.write(np.ascontiguousarray(rows, np.int64).tobytes())
                    self.saved += len(rows)
            self.parts = []

    def read(self, at: int, to: int) -> np.ndarray:
        """Rows ``at`` to ``to``."""
        out = []
        if at < self.saved:
            size = 8 * math.prod(self.columns)
            with open(self.path, "rb") as f:
                f.seek(at * size)
                out.append(np.frombuffer(f.read((min(to, self.saved) - at) * size), np.int64).reshape(-1, *self.columns))
        base = self.saved
        for rows in self.parts:
            if base < to and base + len(rows) > at:
                out.append(rows[max(at - base, 0) : to - base])
            base += len(rows)
        return np.concatenate(out) if out else np.zeros((0, *self.columns), np.int64)

    def take(self, limit: int) -> np.ndarray:
        """The next rows that were not taken yet."""
        rows = self.read(self.taken, min(limit, self.rows - self.taken) + self.taken)
        self.taken += len(rows)
        return rows

    def drop(self) -> None:
        if self.path:
            os.remove(self.path)
        self.parts, self.path = [], None


class _Queue:
    """Entries that leave by key, then in order of arrival."""

    def __init__(self, folder: str, counts: np.ndarray):
        """``counts``: entries to come for each key; a range holds few entries or one key."""
        total = np.cumsum(counts)
        # Narrow ranges let more entries go at once: fewer lead back into their own range.
        size = int(np.clip(8 * np.sqrt(total[-1]), 16, RANGE))
        group = (total - counts) // size
        large = counts > size // 4
        cut = np.flatnonzero((np.diff(group, prepend=-1) != 0) | large | np.append(False, large[:-1]))
        self.first = cut
        self.last = np.append(cut[1:], len(counts)) - 1
        # Numpy sorts short integers in linear time.
        self.range_of = np.repeat(np.arange(len(cut), dtype=np.min_scalar_type(len(cut))), self.last - self.first + 1)
        self.tapes = [_Tape(folder) for _ in cut]
        self.fresh, self.arrived, self.waiting = 0, [], 0

    def push(self, entries: np.ndarray) -> None:
        if len(entries):
            self.arrived.append(entries)
            self.waiting += len(entries)
            if self.waiting > 4 * RANGE:
                self._deal()

    def _deal(self) -> None:
        """Put what has arrived into its ranges."""
        if not self.waiting:
            return
        entries = np.concatenate(self.arrived)
        self.fresh += self.waiting
        self.arrived, self.waiting = [], 0
        place = self.range_of[entries >> _KEY]
        entries = entries[np.argsort(place, kind="stable")]
        ends = np.cumsum(np.bincount(place, minlength=len(self.tapes)))
        for i in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
            self.tapes[i].append(entries[ends[i - 1] if i else 0 : ends[i]])
        if self.fresh > IN_MEMORY:
            for tape in self.tapes:
                tape.spill()
            self.fresh = 0

    def take(self, i: int, limit: int) -> np.ndarray:
        """The next entries of range ``i``."""
        self._deal()
        return self.tapes[i].take(limit)


class _Prefixes:
    """Compares suffixes of a text, several letters at a time."""

    def __init__(self, text: np.ndarray):
        """``text`` ends with its only 0."""
        self.bits = next(b for b in (8, 16, 32) if int(text.max()) < 1 << b)
        self.step = 64 // self.bits
        self.words = text.astype(np.uint64)  # the letters from each place on, the first one lowest
        width = 1
        while width < self.step:
            self.words[:-width] |= self.words[width:] << np.uint64(width * self.bits)
            width *= 2

    def common(self, a: np.ndarray, b: np.ndarray, cap: np.ndarray | int) -> np.ndarray:
        """Length of the common prefix of different suffixes ``a`` and ``b``, at most ``cap``."""
        cap = np.broadcast_to(cap, len(a))
        out, active, done = cap.copy(), np.arange(len(a)), 0
        while len(active):
            differ = self.words[a + done] ^ self.words[b + done]
            found = differ != 0
            same = np.full(int(found.sum()), done)
            for letters in range(1, self.step):
                same += differ[found] << np.uint64(64 - letters * self.bits) == 0
            out[active[found]] = np.minimum(same, cap[active[found]])
            done += self.step
            left = ~found & (cap[active] > done)
            active, a, b = active[left], a[left], b[left]
        return out

    def with_neighbours(self, order: _Tape, cap: int) -> np.ndarray:
        """For each suffix, the length of the prefix it shares with the one before it in ``order``, at most ``cap``."""
        out, last = np.full(len(self.words), -1), -1  # first the suffix before, then the length
        for at in range(0, order.rows, RANGE):
            suffixes = order.read(at, at + RANGE)
            out[suffixes] = np.append(last, suffixes[:-1])
            last = suffixes[-1]
        letter = np.uint64((1 << self.bits) - 1)
        for lo in range(0, len(out), RANGE):
            before = out[lo : lo + RANGE]
            place = np.arange(len(before))
            first = (before < 0) | ((self.words[place + lo - 1] ^ self.words[before - 1]) & letter != 0)
            since = place - np.maximum.accumulate(np.where(first, place, 0))
            heads = np.flatnonzero(since % cap == 0)  # compared again before the cap can hide a difference
            known = before[heads] >= 0
            shared = np.zeros(len(heads), np.int64)
            shared[known] = self.common(heads[known] + lo, before[heads[known]], 2 * cap)
            out[lo : lo + RANGE] = np.minimum(np.repeat(shared, np.diff(heads, append=len(before))) - since % cap, cap)
        return out


def _induce(letters: np.ndarray, seeds: _Tape, folder: str, counts: np.ndarray, everything: bool) -> _Tape:
    """Induce all suffixes that follow from the seeds, in order.

    Keys are twice the letter, plus one for seeds: induced suffixes come first.
    The tape returned has the induced suffixes, with the seeds if ``everything``.
    """
    queue, out = _Queue(folder, counts), _Tape(folder)
    for at in range(0, seeds.rows, RANGE):
        suffixes = seeds.read(at, at + RANGE)
        queue.push((2 * letters[suffixes].astype(np.int64) + 1) << _KEY | suffixes)

    def keep(entries: np.ndarray) -> None:
        out.append((entries if everything else entries[entries >> _KEY & 1 == 0]) & _SUFFIX)
        if len(out.parts) > 256:
            out.spill()

    def successors(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry that each one leads to, and whether it does."""
        before = (entries & _SUFFIX) - 1
        key = 2 * letters[before].astype(np.int64)  # that of the end, which is smallest, if there is none
        return key << _KEY | before, (before >= 0) & (key >= entries >> _KEY)

    for i, tape in enumerate(queue.tapes):
        if queue.first[i] == queue.last[i]:  # one key: first in, first out
            while len(entries := queue.take(i, RANGE)):
                keep(entries)
                new, follows = successors(entries)
                queue.push(new[follows])
        else:
            waiting = queue.take(i, _FAR)
            waiting = waiting[np.argsort(waiting >> _KEY, kind="stable")]
            width = 256
            while len(waiting):
                head = waiting[:width]
                new, follows = successors(head)
                earliest = np.minimum.accumulate(np.where(follows, new >> _KEY, _FAR))
                late = head[1:] >> _KEY > earliest[:-1]
                n = int(late.argmax()) + 1 if late.any() else len(head)
                width = min(max(2 * n, 64), RANGE)
                keep(head[:n])
                new = new[:n][follows[:n]]
                waiting = waiting[n:]
                inside = new >> _KEY <= queue.last[i]
                queue.push(new[~inside])
                if inside.any():
                    new = new[inside]
                    new = new[np.argsort(new >> _KEY, kind="stable")]
                    waiting = np.insert(waiting, np.searchsorted(waiting >> _KEY, new >> _KEY, "right"), new)
        tape.drop()
    return out


def _reversed(tape: _Tape, folder: str) -> _Tape:
    """The suffixes backwards."""
    out = _Tape(folder)
    for to in range(tape.rows, 0, -RANGE):
        out.append(tape.read(max(to - RANGE, 0), to)[::-1])
        if len(out.parts) > 32:
            out.spill()
    return out


def _down(letters: np.ndarray, rising: np.ndarray, seeds: _Tape, folder: str, everything: bool) -> _Tape:
    """Both passes: up from the seeds, then down; the result runs from the largest suffix down."""
    n_letters = int(letters.max()) + 1
    per = lambda which: np.bincount(letters[which], minlength=n_letters)
    falling, seeded = per(~rising), np.zeros(n_letters, np.int64)
    for at in range(0, seeds.rows, RANGE):
        seeded += np.bincount(letters[seeds.read(at, at + RANGE)], minlength=n_letters)
    up = _induce(letters, seeds, folder, np.column_stack([falling, seeded]).ravel(), False)
    back = _reversed(up, folder)
    up.drop()
    mirrored = n_letters - 1 - letters.astype(np.int64 if n_letters > 1 << 15 else np.int16)
    out = _induce(mirrored, back, folder, np.column_stack([per(rising), falling])[::-1].ravel(), everything)
    back.drop()
    return out


def _rising(letters: np.ndarray) -> np.ndarray:
    """True where the suffix is smaller than the next one; the last suffix counts as such."""
    step = np.sign(letters[1:].astype(np.int64) - letters[:-1])
    known = np.append(np.where(step != 0, np.arange(len(step)), len(step)), len(step))
    following = np.minimum.accumulate(known[::-1])[::-1]  # next place where the letter changes
    return np.append(step, 1)[following] > 0


def _rank_in_memory(names: np.ndarray) -> np.ndarray:
    """Suffixes of a short string, ascending: groups of equal prefixes are split by ever longer ones."""
    order = np.argsort(names, kind="stable")
    first = np.append(True, names[order][1:] != names[order][:-1])
    rank = np.empty(len(names) + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(names)), 0))
    rank[-1] = -1  # beyond the end
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    width = 1
    while len(tied):
        own, suffix = rank[order[tied]], order[tied]
        key = own << 32 | rank[np.minimum(suffix + width, len(names))] + 1
        by_key = np.argsort(key)
        suffix, key = suffix[by_key], key[by_key]
        order[tied] = suffix
        first = np.append(True, key[1:] != key[:-1])
        rank[suffix] = np.maximum.accumulate(np.where(first, tied, 0))
        tied = tied[~(first & np.append(first[1:], True))]
        width *= 2
    return order


def _sorted_starts(letters: np.ndarray, rising: np.ndarray, folder: str) -> np.ndarray:
    """The suffixes that start a rising run after a falling one, ascending, with the end before them."""
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    seeds = _Tape(folder)
    seeds.append(starts)
    first = _down(letters, rising, seeds, folder, False)
    is_start = np.zeros(len(letters), bool)
    is_start[starts] = True
    order = np.concatenate([r[is_start[r]] for i in range(0, first.rows, RANGE) for r in [first.read(i, i + RANGE)]] or [starts[:0]])
    first.drop()
    order = np.append(order, len(letters) - 1)[::-1]

    # Name each stretch between two starts by its rank; equal stretches share a name.
    prefixes = _Prefixes(letters)
    length = np.zeros(len(letters), np.int64)
    length[starts] = np.append(starts[1:], len(letters) - 1) - starts + 1 if len(starts) else 0
    new = np.ones(len(order), bool)
    alike = np.flatnonzero(length[order[1:]] == length[order[:-1]]) + 1
    for lo in range(0, len(alike), RANGE):
        part = alike[lo : lo + RANGE]
        size = length[order[part]]
        new[part] = prefixes.common(order[part - 1], order[part], size) < size
    del prefixes, length, alike
    names = np.cumsum(new) - 1
    if names[-1] + 1 == len(order):
        return order
    named = np.empty(len(letters), np.int64)
    named[order] = names
    named = named[starts]
    if len(starts) <= SMALL:
        rank = _rank_in_memory(named)[1:]
    else:
        inner = suffix_order(named, folder)
        rank = np.concatenate([inner.read(i, i + RANGE) for i in range(0, inner.rows, RANGE)])[::-1]
        inner.drop()
    return np.append(len(letters) - 1, starts[rank])


def suffix_order(letters: np.ndarray, folder: str, cap: int = 0) -> _Tape:
    """All suffixes but the last from the largest down; with ``cap`` as rows (suffix, shared).

    ``letters`` are non-negative, fewer than 2**31 and end with the only 0.
    ``shared`` is the length of the prefix shared with the row before, at most
    ``cap``.
    """
    rising, seeds = _rising(letters), _Tape(folder)
    seeds.append(_sorted_starts(letters, rising, folder))
    order = _down(letters, rising, seeds, folder, True)
    if not cap:
        return order
    shared, out = _Prefixes(letters).with_neighbours(order, cap), _Tape(folder, 2)
    for at in range(0, order.rows, RANGE):
        suffixes = order.read(at, at + RANGE)
        out.append(np.column_stack([suffixes, shared[suffixes]]))
        out.spill()
    order.drop()
    return out
