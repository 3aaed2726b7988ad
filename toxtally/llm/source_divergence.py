"""How differently the sources of a language use its words, from exact joint tables.

Every source of a language has a smoothed share for each common word.  Two sources
differ by the sum of the differences between their shares, and a share depends only
on how often the source has the word.  So it takes no more than the joint table of
the two counts: how many words occur ``a`` times in one source and ``b`` times in
the other.  All tables of a language come from one matrix product: a row per word
has a one in the column of each source's count, and its transpose times itself
counts the words of every two columns.  Words are dealt into blocks, and languages
of many sources into pairs of source blocks, so that tasks multiply small matrices;
each prices its tables, and the sums of the blocks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxtally.llm import arrays
from toxtally.llm.tables import saved

# Shares are whole numbers of this part.
SCALE = 1_000_000_000
# Bytes of text whose words are counted at once.
COUNTED_AT_ONCE = 1 << 22
# Words, and sources, of a block: what one task gets.
BLOCK_WORDS = 1 << 13
BLOCK_SOURCES = 64
# Columns of one matrix, unless a single word has more.
COLUMNS = 1 << 11

# Letters are ASCII letters and every byte of other characters; A-Z count as a-z.
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _words(column: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All words of a column's texts, and the row that each stands in."""
    data, offsets = arrays.utf8(column)
    inside = _LETTER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[:-1][np.diff(offsets) > 0]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    letters = _LOWER[data[inside]]
    ends = np.append((np.cumsum(inside) - 1)[starts], len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters))
    return words, np.searchsorted(offsets, starts, "right") - 1


def count_words(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each word and documents with it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", COUNTED_AT_ONCE):
            words, row = _words(batch.column("text"))
            words = words.dictionary_encode()
            term, size = words.indices.to_numpy().astype(np.int64), max(len(words.dictionary), 1)
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            in_document, n = np.unique(row * size + term, return_counts=True)
            keys, at = np.unique(group[in_document // size] * size + in_document % size, return_inverse=True)
            group, term = keys // size, keys % size
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                    sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                    words.dictionary.take(pa.array(term)),
                    pa.array(np.bincount(at, n, len(keys)).astype(np.int64)),
                    pa.array(np.bincount(at, minlength=len(keys)).astype(np.int64)),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

    counted = documents.mapInArrow(read, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """The smoothed share of a word with ``n`` of ``total`` occurrences, exact for any count."""
    wide = (n + smoothing).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + smoothing * terms).cast("decimal(20,0)")) + 1


def _block_sums(table: pa.Table) -> pa.Table:
    """What the words of one block add to the difference of each two sources.

    Rows without a term give the share that a source has for words it lacks; that
    share's part of the sums is left out, as it is the same for all words.
    """
    lacking = table.filter(pc.is_null(table["term"]))
    names = lacking["source"].to_pylist()
    rest = lacking["share"].to_numpy()
    side = lacking["side"].to_numpy()
    present = table.filter(pc.is_valid(table["term"]))
    source = pc.index_in(present["source"], lacking["source"].combine_chunks()).to_numpy()
    word = present["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    shares = np.tile(rest, (int(word.max()) + 1 if len(word) else 0, 1))
    shares[word, source] = present["share"].to_numpy()
    shares = shares[np.argsort(shares.sum(axis=1), kind="stable")]  # rare words, with few counts, first
    sums = np.zeros((len(names), len(names)), np.int64)
    at = 0
    while at < len(shares):
        rows = len(shares) - at
        while True:
            levels = [np.unique(column, return_inverse=True) for column in shares[at : at + rows].T]
            sizes = np.array([len(values) for values, _ in levels])
            if sizes.sum() <= COLUMNS or rows == 1:
                break
            rows = max(1, min(rows // 2, int(rows * COLUMNS / sizes.sum() * 2)))
        firsts = np.cumsum(sizes) - sizes
        one_hot = np.zeros((rows, int(sizes.sum())), np.float32)  # products are exact up to 2^24 words
        for first, (_, level) in zip(firsts, levels):
            one_hot[np.arange(rows), first + level] = 1
        joint = (one_hot.T @ one_hot).astype(np.int64)
        prices = np.concatenate([values for values, _ in levels])
        joint *= np.abs(prices[:, None] - prices)
        sums += np.add.reduceat(np.add.reduceat(joint, firsts, axis=0), firsts, axis=1)
        at += rows
    sums -= len(shares) * np.abs(rest[:, None] - rest)
    # Two different source blocks meet here for their common pairs only.
    wanted = (side[:, None] != side) | (table["left"][0].as_py() == table["right"][0].as_py())
    one, other = np.nonzero(wanted & (sums != 0))
    names = pa.array(names, pa.string())
    return pa.table(
        {
            "lang": pa.array([table["lang"][0].as_py()] * len(one), pa.string()),
            "source": names.take(pa.array(one)),
            "item": names.take(pa.array(other)),
            "sum": pa.array(sums[one, other]),
        }
    )


def _joint_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, sum) for every two sources: their difference beyond that of words both lack."""
    side = F.pmod(F.xxhash64("source"), F.col("sides")).cast("int").alias("side")
    blocks = F.ceil(F.col("terms") / BLOCK_WORDS)
    block = F.pmod(F.xxhash64("term"), blocks).cast("int")
    # The share of lacking words goes to every block of its language.
    lacking = groups.where("terms > 0").select(
        "lang", "source", "sides", side, F.lit(None).cast("string").alias("term"), F.col("rest").alias("share"),
        F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("block"),
    )
    rows = shares.select("lang", "source", "sides", side, "term", "share", block.alias("block")).unionByName(lacking)
    met = F.explode(F.sequence(F.lit(0), (F.col("sides") - 1).cast("int")))
    pairs = rows.withColumn("met", met).select(
        "lang", "block", F.least("side", "met").alias("left"), F.greatest("side", "met").alias("right"),
        "source", "side", "term", "share",
    )
    sums = pairs.groupBy("lang", "block", "left", "right").applyInArrow(
        _block_sums, "lang string, source string, item string, sum bigint"
    )
    return sums.groupBy("lang", "source", "item").agg(F.sum("sum").alias("sum"))


def source_divergence(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = 30,
    smoothing: int = 5,
    top: int = 50,
) -> DataFrame:
    """Compare the word use of all sources within each language.

    Words are runs of letters, A-Z as a-z; those in at least ``min_documents``
    documents of a language count there.  With ``n`` of the ``N`` occurrences of all
    ``V`` such words, a word's share is ``1 + (n + smoothing) * 10^9 // (N + smoothing * V)``.
    Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: every other source of the language, with the summed differences
      between both sources' shares (0 without such words);
    * part ``term``: the ``top`` words that the source has and uses more than the
      language as a whole, with the difference.

    Ranks count from 1 by value, highest first, then by item.  Null texts, languages
    and sources count as empty strings, and a source without words is still compared.
    An empty table gives no rows.  Other columns of the input are not read.
    """
    rows = documents.select(
        *(F.coalesce(F.col(old), F.lit("")).alias(new) for old, new in ((text, "text"), (lang, "lang"), (source, "source")))
    )
    counts = saved(count_words(rows), "source-words")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = saved(terms.where(F.col("docs") >= min_documents).drop("docs"), "common-words")
    counts = saved(counts.drop("docs").join(terms, ["lang", "term"]), "common-source-words")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct()
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("sides"))
    groups = (
        groups.join(sizes, "lang").join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "lang_total", "total"])
        .withColumn("rest", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"), smoothing)))
    )
    groups = saved(groups, "source-groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn(
        "share", _share(F.col("n"), F.col("total"), F.col("terms"), smoothing)
    )
    others = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    beyond = F.coalesce("sum", F.lit(0))
    both_lack = F.coalesce(F.col("terms") * F.abs(F.col("rest") - F.col("other_rest")), F.lit(0))
    pairs = (
        groups.join(others, "lang").where("source != item")
        .join(_joint_sums(shares, groups), ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (beyond + both_lack).alias("value"))
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(best))
    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing)
    words = (
        shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - usual).alias("value"))
        .where("value > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )
    return pairs.unionByName(words)
