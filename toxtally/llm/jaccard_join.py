"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

Documents link when their sets of word n-grams are similar enough; groups are
the connected components.  No link between different sets is missed:

1.  Equal sets are one node from the start.
2.  Candidates.  Two similar sets differ in few hashes.  The range of hashes is
    cut into more parts than that, so similar sets have a whole part in common.
    A part holds several hashes from all over the text: sharing a passage is not
    enough to share one.  Sets with a common part are connected, less the pairs
    whose bitmaps rule a link out, and the components are cells: all links lie
    inside them.
3.  Links.  Each cell's sets go through a signature tree, which verifies
    pairs by their true overlap.  Large cells are dealt over tasks; sets that a
    first pass leaves apart meet all others of their cell in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from toxtally.llm import arrays
from toxtally.llm.components import components
from toxtally.llm.filters import HashFilter
from toxtally.llm.signature_tree import SignatureTree
from toxtally.llm.tables import TEXT_BATCHES, saved

# Elements of all sets that one task links at once (32 MB).
CHUNK = 1 << 22
# Most sets with a part in common that are compared by their bitmaps; more are connected without a look.
CROWD = 1 << 12
# Bitmaps that one call compares, those of several parts together.
BUNCH = 1 << 14
# Sets of a large cell that every one of its tasks gets, to connect their finds.
HUBS = 16
# Bytes of text whose sets are made at once; bounds a task's temporary arrays.
SLICE = 1 << 19
# Bits of the filters that keep most rows without candidates from being shuffled: 2 and 16 MB.
SET_BITS = 1 << 24
PART_BITS = 1 << 27


def _sets(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and how many each has."""
    words, firsts = arrays.hash_words(*arrays.utf8(batch.column("text")), arrays.NON_SPACE)
    by_length = {k: arrays.grams(words, k) for k in range(1, n + 1)}
    sets = []
    for lo, hi in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if hi - lo >= n:
            sets.append(np.unique(by_length[n][lo : hi - n + 1]))
        elif hi > lo:
            sets.append(by_length[hi - lo][lo : lo + 1])
        else:
            sets.append(words[:0])
    return np.concatenate(sets) if sets else words[:0], np.array([len(s) for s in sets], np.int64)


def _sums(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum modulo 2^64 over each set; 0 for an empty one."""
    ends = np.cumsum(sizes)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
    return total[ends] - total[ends - sizes]


def _identity(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit digest of each set."""
    return _sums(arrays.mix(values + np.uint64(11)), sizes), _sums(arrays.mix(values ^ np.uint64(0x5BD1E995)), sizes)


@lru_cache
def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size of each class of sets, and for pairs whose larger set is in it: most differences, parts.

    There are as many parts as differences and one more, and so many on top as
    are likely to be empty, since an empty part says nothing.
    """
    least, differences, parts = [1], [], []
    while least[-1] < 1 << 30:
        size = least[-1]
        least.append(max(size + 1, size * 3 // 2))
        most = 2 * (least[-1] - 1) * (100 - percent) // (100 + percent)
        count = most + 1
        for _ in range(8):
            empty = count * exp(-size / count)
            count = most + 1 + round(empty + 2 * sqrt(empty))
        differences.append(most)
        parts.append(count if most else 0)  # without a difference they are equal, and one node
    return np.array(least[:-1]), np.array(differences), np.array(parts)


def common_parts(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, hash of a part): any two different sets that are similar enough have one of these hashes in common.

    ``values`` holds the sorted distinct hashes of all sets, one set after the other.
    """
    least, differences, parts = _size_classes(percent)
    first = np.searchsorted(least, sizes, "right") - 1
    last = np.searchsorted(least, 100 * sizes // percent, "right") - 1  # class of the largest similar set
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mix(values + np.uint64(29)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    owners, hashes = [], []
    for step in range(int((last - first).max(initial=-1)) + 1):
        kind = first + step
        sets = np.flatnonzero((sizes > 0) & (kind <= last) & (parts[np.minimum(kind, len(parts) - 1)] > 0))
        if not len(sets):
            continue
        kind, size = kind[sets], sizes[sets]
        owner = np.repeat(np.arange(len(sets)), size)
        start = np.cumsum(size) - size
        at = np.arange(len(owner)) + np.repeat(ends[sets] - size - start, size)
        part = ((values[at] >> np.uint64(32)) * parts[kind].astype(np.uint64)[owner] >> np.uint64(32)).astype(np.int64)
        new = np.ones(len(at), bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        run = np.flatnonzero(new)
        end = np.append(run[1:], len(at)) - 1
        name = arrays.mix((kind[owner[run]] << 40 | part[run]).astype(np.uint64) + np.uint64(1))
        owners.append(sets[owner[run]])
        hashes.append(arrays.mix(sums[at[end] + 1] - sums[at[run]] + name))

        # Of two sets with too many empty parts, every pair shares one of its smallest hashes.
        few = np.bincount(owner[run], minlength=len(sets)) <= differences[kind]
        nth = np.arange(len(owner)) - start[owner]
        front = few[owner] & (nth <= size[owner] + (-percent * size[owner]) // 100)
        owners.append(sets[owner[front]])
        hashes.append(arrays.mix(values[at[front]] + kind[owner[front]].astype(np.uint64)))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate(hashes)[order]


def _bitmaps(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set, which last bits its hashes have, of at least twice as many as it has hashes."""
    maps, ends = [], np.cumsum(sizes)
    for size, end in zip(sizes.tolist(), ends.tolist()):
        bits = 1 << max(2 * size - 1, 63).bit_length()
        slots = (values[end - size : end] & np.uint64(bits - 1)).astype(np.int64)
        maps.append(np.packbits(np.bincount(slots, minlength=bits) > 0).tobytes())
    return maps


def may_be_similar(map_a: bytes, size_a: int, map_b: bytes, size_b: int, percent: int) -> bool:
    """False when the bitmaps of two sets show that they have too little in common."""
    a, b = np.frombuffer(map_a, np.uint8), np.frombuffer(map_b, np.uint8)
    width = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(m.reshape(-1, width), axis=0) for m in (a, b))
    hidden = min(size_a - int(np.bitwise_count(a).sum()), size_b - int(np.bitwise_count(b).sum()))
    common = int(np.bitwise_count(a & b).sum()) + hidden
    return (100 + percent) * common >= percent * (size_a + size_b)


def connect_similar(maps: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets whose bitmaps do not rule a link out, directly or through others."""
    width = min(map(len, maps))
    bits = np.stack([np.bitwise_or.reduce(np.frombuffer(m, np.uint8).reshape(-1, width), axis=0) for m in maps]).view(np.uint64)
    hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    rest, reached, pairs = np.arange(len(maps)), [], []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        one = reached.pop()
        common = np.bitwise_count(bits[rest] & bits[one]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[rest], hidden[one])
        near = (100 + percent) * common >= percent * (sizes[rest] + sizes[one])
        found, rest = rest[near].tolist(), rest[~near]
        reached += found
        pairs += [(one, other) for other in found]
    return pairs


def _common_part_hashes(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The hashes (part) that several documents have for a part of their set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", SLICE):
            _, parts = common_parts(*_sets(batch, n), percent)
            yield pa.RecordBatch.from_arrays([pa.array(arrays.signed(parts))], ["part"])

    parts = documents.select("text").mapInArrow(read, "part bigint")
    return saved(parts.groupBy("part").count().where("count > 1").select("part"), "common-parts", TEXT_BATCHES)


def _describe(documents: DataFrame, n: int, percent: int, common: HashFilter) -> DataFrame:
    """(given, row_key, n_shingles, set_a, set_b, bits, parts) of each document (given, text).

    Of the parts only those are kept that others may have too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in arrays.slices(batches, "text", SLICE):
            values, sizes = _sets(batch, n)
            owner, parts = common_parts(values, sizes, percent)
            shared = common.may_have(parts)
            owner, parts = owner[shared], parts[shared]
            keys = np.arange(row, row + len(batch))
            row += len(batch)
            a, b = _identity(values, sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("given"),
                    pa.array(keys),
                    pa.array(sizes),
                    pa.array(arrays.signed(a)),
                    pa.array(arrays.signed(b)),
                    pa.array(_bitmaps(values, sizes), pa.binary()),
                    arrays.list_array(np.bincount(owner, minlength=len(batch)), arrays.signed(parts)),
                ],
                ["given", "row_key", "n_shingles", "set_a", "set_b", "bits", "parts"],
            )

    numbers = [StructField(c, LongType()) for c in ("row_key", "n_shingles", "set_a", "set_b")]
    lists = [StructField("bits", BinaryType()), StructField("parts", ArrayType(LongType()))]
    return documents.mapInArrow(read, StructType([documents.schema["given"], *numbers, *lists]))


def _connections(alike: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets with a part in common, and few others."""
    groups = alike.groupBy("part").agg(
        F.min("node").alias("low"),
        F.max("node").alias("high"),
        F.sum("node").alias("sum"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.count("*").alias("n"),
    )
    groups = saved(groups, "part-groups")
    # A part of two or three sets gives their pairs, to be looked at one by one.
    mid = F.when(F.col("n") == 3, F.col("sum") - F.col("low") - F.col("high"))
    pair = lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    pairs = F.array(pair("low", "high"), pair("low", mid), pair(mid, "high"))
    pairs = groups.where("n < 4").select(F.explode(pairs).alias("pair")).select("pair.*").where("a != b").distinct()
    for end in ("a", "b"):
        about = rows.select(F.col("row_key").alias(end), F.struct("bits", "n_shingles").alias(f"set_{end}"))
        pairs = pairs.join(about, end)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(*(batch.column(c).field(i).to_pylist() for c in ("set_a", "set_b") for i in (0, 1)))
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(*s, percent) for s in sets], pa.bool_()))

    similar = pairs.select("a", "b", "set_a", "set_b").mapInArrow(read, "a bigint, b bigint")
    crowds = alike.join(groups.where(F.col("n") > CROWD).select("part", "low"), "part")
    crowds = crowds.select(F.col("low").alias("a"), F.col("node").alias("b"))
    return similar.unionByName(_connections_of_several(alike, rows, groups, percent)).unionByName(crowds)


def _connections_of_several(alike: DataFrame, rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within the parts that four or more sets have, up to a crowd."""
    # Near copies have many parts in common: one part stands for all that the same sets have.
    several = groups.where(F.col("n").between(4, CROWD)).groupBy("low", "high", "members", "n").agg(F.min("part").alias("part"))
    several = saved(several.select("part", "n"), "part-groups")
    bunches = (several.agg(F.sum("n")).first()[0] or 0) // BUNCH + 1
    about = rows.select(F.col("row_key").alias("node"), "n_shingles", "bits")
    members = alike.join(several.select("part"), "part").join(about, "node")

    def connect(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        parts, nodes, sizes = (table[c].to_numpy() for c in ("part", "node", "n_shingles"))
        maps, pairs = table["bits"].to_pylist(), []
        borders = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for lo, hi in zip(borders[:-1], borders[1:]):
            pairs += [(lo + i, lo + j) for i, j in connect_similar(maps[lo:hi], sizes[lo:hi], percent)]
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})

    return members.groupBy(F.pmod("part", F.lit(bunches)).alias("bunch")).applyInArrow(connect, "a bigint, b bigint")


def _read_sets(documents: DataFrame, n: int, wanted: HashFilter) -> DataFrame:
    """(set_a, set_b, hashes) of the documents whose set may be wanted, each set once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", SLICE):
            values, sizes = _sets(batch, n)
            a, b = _identity(values, sizes)
            ends = np.cumsum(sizes)
            rows = np.flatnonzero(wanted.may_have(a) & (sizes > 0))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(arrays.signed(a[rows])),
                    pa.array(arrays.signed(b[rows])),
                    pa.array([values[ends[i] - sizes[i] : ends[i]].tobytes() for i in rows], pa.binary()),
                ],
                ["set_a", "set_b", "hashes"],
            )

    sets = documents.select("text").mapInArrow(read, "set_a bigint, set_b bigint, hashes binary")
    return sets.groupBy("set_a", "set_b").agg(F.first("hashes").alias("hashes"))


def _link(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) between the nodes of each group; ``linked`` tells which are connected already."""

    def link(table: pa.Table) -> pa.Table:
        nodes, linked = table["node"].to_numpy(), table["linked"].to_numpy()
        _, once = np.unique(nodes, return_index=True)
        sets = [np.frombuffer(table["hashes"][int(i)].as_py(), np.uint64) for i in once]
        order = sorted(range(len(once)), key=lambda i: (len(sets[i]), sets[i][0]))
        nodes, linked = nodes[once][order], linked[once][order]
        sets = [sets[i] for i in order]
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        found = SignatureTree(np.concatenate(sets), offsets, linked, percent).find() if len(sets) > 1 else []
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    return rows.groupBy(*keys).applyInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(
    documents: DataFrame, text: str = "text", id_column: str = "doc_id", words: int = 3, percent: int = 90
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id a chain of links reaches, to every document.

    A document's set holds the hashes of its distinct runs of ``words`` words,
    A-Z as a-z; with fewer words the whole sequence is its one element.  Two
    documents link when their sets have at least ``percent`` % of their union in
    common.  Null texts and texts without words have an empty set, no link, and
    their own id.  Rows without an id count in a group but do not name it.
    All columns but the text are returned; those named like the new ones are replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in (text, "n_shingles", "component_id")]
    documents = documents.select(
        F.struct(F.struct(*kept).alias("kept"), F.col(f"`{id_column}`").alias("id")).alias("given"),
        F.col(f"`{text}`").alias("text"),
    )
    common = _common_part_hashes(documents, words, percent)
    rows = saved(_describe(documents, words, percent, HashFilter(common, "part", PART_BITS)), "shingles", TEXT_BATCHES)
    same = ["set_a", "set_b"]
    nodes = saved(
        rows.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("row_key").alias("node"), F.min("given.id").alias("least"), F.first("n_shingles").alias("size")),
        "shingle-sets",
    )
    parts = rows.select(F.explode("parts").alias("part"), *same).distinct().join(common, "part")
    alike = saved(parts.join(nodes, same).select("part", "node"), "alike")
    cells = components(_connections(alike, rows, percent))
    parts = alike.groupBy("node").agg(F.count("*").alias("n_parts"))
    members = cells.withColumnRenamed("component", "cell").join(nodes, "node").join(parts, "node")
    links = _links_in_cells(documents, saved(members, "cells"), words, percent)

    groups = components(links)
    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_set = saved(named.join(names, "component").select(*same, "component_id"), "groups")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("given.id"))
    return (
        rows.drop("parts", "bits")
        .join(by_set, same, "left")
        .select("given.kept", "n_shingles", own.alias("component_id"))
        .select("kept.*", "n_shingles", "component_id")
    )


def _links_in_cells(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    sizes = members.groupBy("cell").agg(F.sum("size").alias("total"))
    sizes = saved(sizes.select("cell", F.ceil(F.col("total") / CHUNK).cast("int").alias("chunks")), "cells")
    # Sets with the most parts in common with others are near the middle of their cell.
    central = Window.partitionBy("cell").orderBy(F.desc("n_parts"), "node")
    hubs = members.join(sizes.where("chunks > 1"), "cell").withColumn("nth", F.row_number().over(central))
    hubs = saved(hubs.where(F.col("nth") <= HUBS).select("node", F.lit(True).alias("is_hub")), "hubs")
    sets = _read_sets(documents, words, HashFilter(members, "set_a", SET_BITS))
    sets = sets.join(members.select("set_a", "set_b", "node", "cell"), ["set_a", "set_b"]).join(sizes, "cell")
    sets = sets.join(hubs, "node", "left").select("cell", "is_hub", "chunks", "node", "hashes")
    sets = saved(sets, "cell-sets", TEXT_BATCHES)

    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    dealt = sets.withColumn("chunk", F.explode(F.when(F.col("is_hub"), every).otherwise(F.array(chunk))))
    first = saved(_link(dealt.withColumn("linked", F.col("node")), ["cell", "chunk"], percent), "links")
    large = sets.where("chunks > 1")
    if large.isEmpty():
        return first

    # Sets outside their cell's largest group meet every other set of the cell.
    groups = components(first)
    grouped = saved(
        large.select("cell", "node", "chunks")
        .join(groups, "node", "left")
        .select("cell", "node", "chunks", F.coalesce("component", "node").alias("linked")),
        "cell-groups",
    )
    largest = grouped.groupBy("cell", "linked").count().groupBy("cell").agg(F.max_by("linked", "count").alias("main"))
    loose = saved(grouped.join(largest, "cell").withColumn("loose", F.col("linked") != F.col("main")), "cell-groups")
    rest = loose.groupBy("cell").agg(F.sum(F.col("loose").cast("int")).alias("n_loose"), F.count("*").alias("n"))
    rest = saved(rest.where("n_loose > 0"), "cell-groups")
    again = (
        large.select("cell", "node", "hashes")
        .join(loose.select("node", "chunks", "linked", "loose"), "node")
        .join(rest, "cell")
        .withColumn("strips", F.ceil(F.col("n_loose") * F.col("chunks") / F.col("n")).cast("int"))
    )
    strip = F.array(F.pmod(F.xxhash64("node", F.lit(2)), F.col("strips")).cast("int"))
    own, all_chunks, all_strips = F.array(chunk), every, F.sequence(F.lit(0), F.col("strips") - 1)
    as_any = again.withColumn("chunk", F.explode(own)).withColumn("strip", F.explode(all_strips))
    as_loose = again.where("loose").withColumn("chunk", F.explode(all_chunks)).withColumn("strip", F.explode(strip))
    columns = ["cell", "chunk", "strip", "node", "linked", "hashes"]
    both = as_any.select(*columns).unionByName(as_loose.select(*columns))
    return first.unionByName(saved(_link(both, ["cell", "chunk", "strip"], percent), "links"))
