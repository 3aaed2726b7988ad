"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over windows of 256 bytes, each filter keeps
its largest response in the window, and a softmax over those gives a
probability per language.  The network is trained in numpy on a bounded sample
of labelled texts and then applied to every window of every text; a text's
probabilities are the mean over its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxtally.llm import arrays
from toxtally.llm.tables import keeps_columns

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Training sample: so many texts of each language, one stretch of so many characters from each.
SAMPLE_PER_LANGUAGE = 1500
# Parts of a language that are sorted apart for the sample.
_BUCKETS = 16
STRETCH = 400
UNKNOWN = "und"

_EPOCHS = 12
_BATCH = 64
_AT_ONCE = 32
# Places of a filter in a window, the same for all widths.
_PLACES = WINDOW - max(WIDTHS) + 1


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, padded with zeros; each window's text and length."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[text] + nth * WINDOW
    length = np.minimum(offsets[text + 1] - start, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    out = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start] if len(text) else np.zeros((0, WINDOW), np.uint8)
    out = np.where(np.arange(WINDOW) < length[:, None], out, 0).astype(np.uint8)
    return out, text, length


@dataclass
class ByteNetwork:
    """``filters[w][j]`` holds the response of each filter of width ``w`` to each byte at place ``j``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter in each window, and where it is."""
        best, where = [], []
        for w, table in self.filters.items():
            response = table[0][x[:, :_PLACES]]
            for j in range(1, w):
                response += table[j][x[:, j : j + _PLACES]]
            at = response.argmax(axis=1)
            best.append(np.take_along_axis(response, at[:, None], 1)[:, 0])
            where.append(at)
        return np.concatenate(best, 1), np.concatenate(where, 1)

    def _pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to two bytes at once: at places 0 and 1 of every filter, and at places 2 and 3."""
        first, second = [], []
        for w, table in self.filters.items():
            add = lambda j: table[j] if j < w else np.zeros_like(table[0])
            first.append(add(0)[:, None] + add(1)[None])
            if w > 2:
                second.append(add(2)[:, None] + add(3)[None])
        return tuple(np.concatenate(t, 2).reshape(1 << 16, -1) for t in (first, second))

    def largest(self, x: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """What :meth:`pooled` gives, without the places and with fewer look-ups."""
        pairs = x[:, :-1].astype(np.intp) << 8 | x[:, 1:]
        response = tables[0].take(pairs[:, :_PLACES], axis=0, mode="clip")
        response[:, :, -tables[1].shape[1] :] += tables[1].take(pairs[:, 2 : 2 + _PLACES], axis=0, mode="clip")
        n = _PLACES
        while n > 1:  # fold the window in half
            half = (n + 1) // 2
            response = np.maximum(response[:, :half], response[:, n - half : n])
            n = half
        return response[:, 0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        tables = self._pair_tables()
        out = [self._softmax(self.largest(x[i : i + _AT_ONCE], tables)) for i in range(0, len(x), _AT_ONCE)]
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.weights + self.bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Train on one window of each text, some of them cut short so that short texts are known too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    x, text, _ = _windows(*arrays.utf8(pa.array([t[:WINDOW] for t in texts], pa.string())))
    firsts = np.flatnonzero(np.diff(text, prepend=-1))
    x, y = x[firsts], y[text[firsts]]
    filters = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    net = ByteNetwork(
        languages,
        filters,
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parameters = [*filters.values(), net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(_EPOCHS):
        order = rng.permutation(len(x))
        for i in range(0, len(order), _BATCH):
            pick = order[i : i + _BATCH]
            length = np.where(rng.random(len(pick)) < 0.5, WINDOW, rng.integers(12, WINDOW, len(pick)))
            seen = np.where(np.arange(WINDOW) < length[:, None], x[pick], 0)
            pooled, where = net.pooled(seen)
            error = net._softmax(pooled)
            error[np.arange(len(pick)), y[pick]] -= 1
            error /= len(pick)
            back = (error @ net.weights.T) * (pooled > 0)
            gradients = []
            for k, w in enumerate(WIDTHS):
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                g = np.zeros_like(filters[w])
                for j in range(w):
                    byte = np.take_along_axis(seen, where[:, columns] + j, 1)
                    np.add.at(g[j], (byte, np.arange(FILTERS)), back[:, columns])
                gradients.append(g)
            gradients += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(parameters, gradients, moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def training_sample(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> tuple[list[str], list[str]]:
    """A stretch from each of ``per_language`` texts of every language, picked by a hash of the text.

    The lowest hashes are picked in buckets first, twice as many as one is likely
    to need, so no task sorts a whole language.
    """
    mixed = F.xxhash64(text)
    in_bucket = Window.partitionBy("lang", F.pmod(F.xxhash64("mixed"), F.lit(_BUCKETS))).orderBy("mixed", "stretch")
    start = F.pmod(mixed, F.greatest(F.lit(1), F.length(text) - STRETCH)).cast("int") + 1
    ranked = Window.partitionBy("lang").orderBy("mixed", "stretch")
    rows = (
        labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .select(F.col(lang).alias("lang"), F.substring(F.col(text), start, F.lit(STRETCH)).alias("stretch"), mixed.alias("mixed"))
        .withColumn("n", F.row_number().over(in_bucket))
        .where(F.col("n") <= -(-2 * per_language // _BUCKETS))
        .withColumn("n", F.row_number().over(ranked))
        .where(F.col("n") <= per_language)
        .orderBy("lang", "n")
        .collect()  # at most per_language short rows for each language
    )
    return [r["stretch"] for r in rows], [r["lang"] for r in rows]


@keeps_columns("text")
def identify(documents: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every document.

    Whole texts are read.  A null text, or one without a letter, is ``und``
    with score 0, and so is every text when there was nothing to learn from
    (``network`` is None).  Columns named like the new ones are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "has_letter")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, text, 1 << 21):
            has_letter = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            names = np.full(len(batch), UNKNOWN, object)
            scores = np.zeros(len(batch))
            if network:
                x, owner, length = _windows(*arrays.utf8(batch.column(text)))
                weighted = network.probabilities(x) * length[:, None]
                total = np.stack([np.bincount(owner, c, len(batch)) for c in weighted.T], 1)
                best = total.argmax(axis=1)
                share = total[np.arange(len(batch)), best] / np.maximum(total.sum(axis=1), 1e-9)
                names[has_letter] = np.array(network.languages, object)[best[has_letter]]
                scores[has_letter] = np.clip(share[has_letter], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores)],
                [*kept, "lang_pred", "score"],
            )

    types = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return documents.select(*kept, has_letter.alias("has_letter")).mapInArrow(
        read, f"{types}lang_pred string, score double"
    )


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> ByteNetwork | None:
    """A network for the languages of a labelled table; None if no row has a label and a letter."""
    texts, labels = training_sample(labelled, text, lang)
    return fit(texts, labels) if texts else None
