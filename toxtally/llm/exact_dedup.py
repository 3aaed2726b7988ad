"""Exact de-duplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by text digest.  New data is
reduced to one row per digest, a sort-merge anti-join finds the digests the
index lacks, and those are appended; the index side of that join is read in
bucket order and never shuffled.  Adding the same data again changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.llm.tables import keeps_columns, saved

DIGEST = "text_sha256"
BUCKETS = 64


def with_digest(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    normalised = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return documents.withColumn(DIGEST, F.sha2(normalised, 256))


class DigestIndex:
    """The digests seen so far, each with the id of the row that stays."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = BUCKETS):
        """Open the index at ``path``, or start one.  ``buckets`` is fixed for the life of an index."""
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({DIGEST} STRING, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, firsts: DataFrame) -> None:
        """Append the rows (digest, keep_id), one per digest, whose digest is new."""
        fresh = firsts.join(self.read().hint("merge"), DIGEST, "left_anti").select(DIGEST, "keep_id")
        fresh.repartition(self.buckets, DIGEST).sortWithinPartitions(DIGEST).write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def _groups(documents: DataFrame, index: DigestIndex, id_column: str) -> tuple[DataFrame, DataFrame]:
    """The rows with a key each, and per digest: its size here, the id that stays and the row that has it."""
    rows = saved(documents.withColumn("row_key", F.monotonically_increasing_id()), "digests")
    order = F.struct(F.col(id_column).isNull(), F.col(id_column).alias("id"), "row_key")
    here = saved(
        rows.groupBy(DIGEST).agg(F.min(order).alias("first"), F.count("*").alias("group_size")), "digest-groups"
    )
    index.add(here.select(DIGEST, F.col("first.id").alias("keep_id")))
    stays = F.when(F.col("keep_id").eqNullSafe(F.col("first.id")), F.col("first.row_key"))
    groups = here.join(index.read(), DIGEST).select(DIGEST, "keep_id", "group_size", stays.alias("kept_key"))
    return rows, saved(groups, "digest-groups")


def load(documents: DataFrame, index: DigestIndex, id_column: str = "doc_id") -> None:
    """Add the texts of a table with digests to the index, each with its smallest id."""
    index.add(documents.groupBy(DIGEST).agg(F.min(id_column).alias("keep_id")))


@keeps_columns("id_column", DIGEST)
def mark_duplicates(documents: DataFrame, index: DigestIndex, id_column: str = "doc_id") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row of a table with digests.

    Of equal texts the row with the smallest id stays, unless the index has the
    text from earlier data.  Rows without an id stay only if no equal text has
    one; of rows that repeat an id and its text, one stays.  ``group_size``
    counts the equal texts of this table.  Columns named like the new ones are
    replaced.
    """
    rows, groups = _groups(documents, index, id_column)
    kept = F.coalesce(F.col("row_key") == F.col("kept_key"), F.lit(False))
    return rows.join(groups, DIGEST).withColumn("kept", kept).drop("row_key", "kept_key")


@keeps_columns("id_column", DIGEST)
def drop_duplicates(documents: DataFrame, index: DigestIndex, id_column: str = "doc_id") -> DataFrame:
    """The rows that :func:`mark_duplicates` keeps, with all their columns.

    The others are removed by key: while they are few, texts are not shuffled.
    """
    rows, groups = _groups(documents, index, id_column)
    marked = rows.select("row_key", DIGEST).join(groups.select(DIGEST, "kept_key"), DIGEST)
    others = saved(marked.where(~F.col("row_key").eqNullSafe(F.col("kept_key"))).select("row_key"), "dropped-copies")
    return rows.join(others, "row_key", "left_anti").drop("row_key")
