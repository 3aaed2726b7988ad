"""Substring search by an index of three-letter pieces.

A search for ``%term%`` normally reads every name.  The index lists, for each
run of three characters, the names that contain it; only names with every
piece of the term can match, and only those are compared.  While they are few,
they are looked up by value and most of the table is not read.  Results are
those of the full scan.

The index folder holds two tables.  ``pieces`` (piece, name_hash) is sorted by
piece, so a search reads the row groups of its own pieces.  ``rows`` has the
indexed table sorted by the hash of its names.  Both are dealt by ranges, so a
piece that most names have is split over many files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.functions.text import contains_pattern
from toxtally.sources import serving

LENGTH = 3
HASH = "name_hash"
# Up to so many names are looked up by value, which skips row groups (Spark's own bound for that); more are joined.
LOOKED_UP = 10


def term_pieces(term: str) -> list[str]:
    """The three-character pieces that every match of the term has; ``%`` and ``_`` stand for others."""
    runs = re.split("[%_]", term)
    return sorted({run[i : i + LENGTH] for run in runs for i in range(len(run) - LENGTH + 1)})


def build_name_index(table: DataFrame, name: str, path: str) -> None:
    """Write the index of ``table`` by its column ``name`` to the folder ``path``, in place of an earlier one."""
    rows = table.withColumn(HASH, F.xxhash64(name))
    serving.write_table(rows.repartitionByRange(HASH).sortWithinPartitions(HASH), f"{path}/rows")
    starts = F.sequence(F.lit(1), F.length(name) - (LENGTH - 1))
    pieces = F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(LENGTH)))
    pieces = (
        rows.where(F.length(name) >= LENGTH)
        .select(F.explode(F.array_distinct(pieces)).alias("piece"), HASH)
        .distinct()
        .repartitionByRange("piece", HASH)
        .sortWithinPartitions("piece", HASH)
    )
    serving.write_table(pieces, f"{path}/pieces")


def rows_with_name_like(spark: SparkSession, path: str, name: str, term: str) -> DataFrame:
    """The indexed rows whose name matches ``LIKE '%term%'``.

    ``%`` and ``_`` in the term are wildcards.  A term without three plain
    characters in a row has no piece to look up and scans all rows.
    """
    rows = serving.read_table(spark, f"{path}/rows")
    pieces = term_pieces(term)
    if pieces:
        listed = serving.read_table(spark, f"{path}/pieces").where(F.col("piece").isin(pieces))
        names = listed.groupBy(HASH).count().where(F.col("count") == len(pieces)).select(HASH)
        first = [r[0] for r in names.limit(LOOKED_UP + 1).collect()]
        few = len(first) <= LOOKED_UP
        rows = rows.where(F.col(HASH).isin(first)) if few else rows.join(names, HASH, "left_semi")
    return rows.where(contains_pattern(name, term)).drop(HASH)
