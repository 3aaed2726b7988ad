"""A word-count store that streaming jobs upsert into, batch by batch.

Layout under the store folder::

    base/                 counts left by an earlier run (may be empty)
    updates/writer=W/batch_id=N/
                          running counts that the stream with checkpoint W
                          reached for the words changed by its batch N
    merged/version=V/counts/
                          one row per word: its count, and how much of it came
                          from each writer
    merged/version=V/batches/
                          the last batch of each writer that the counts include

Each micro-batch overwrites only its own ``batch_id`` folder with the count
each changed word has reached since the stream began, so replaying a batch
after a failure rewrites the same rows and never adds twice, and a batch
costs work for its own words only.

A merge turns the store back into one row per word.  It writes a new version
and, as its last step, the list of batches in it; that list makes the version
the current one.  A merge that stops before leaves the store as it was.  Batches
in the current version are no longer part of the store and never read again, so
a read costs one row per word and what the stream wrote since.  The current
value of a word is its merged count plus, for each writer, what its running
count has grown by since the merge.  One job merges a store at a time.

Batch ids and running counts restart with a new checkpoint, so each
checkpoint has an id and a folder of its own: a store reopened with a new
checkpoint adds to its old counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.sources import serving

COUNT_SCHEMA = "word string, count bigint"
MERGED_SCHEMA = "word string, count bigint, reached map<string,bigint>"
BATCH_SCHEMA = "writer string, batch_id bigint"


def _base(store: str) -> str:
    return f"{store.rstrip('/')}/base"


def _updates(store: str) -> str:
    return f"{store.rstrip('/')}/updates"


def store_exists(spark: SparkSession, store: str) -> bool:
    return serving.is_committed(spark, _base(store))


def create_store(spark: SparkSession, store: str, initial: DataFrame | None = None) -> None:
    """Create the store with ``initial`` counts as its base (empty if None).

    An existing store is left as it is, so a restarted job never resets it.
    """
    if store_exists(spark, store):
        return
    if initial is None:
        initial = spark.createDataFrame([], COUNT_SCHEMA)
    serving.write_table(initial.select(F.col("word").cast("string"), F.col("count").cast("bigint")), _base(store))


def read_base(spark: SparkSession, store: str) -> DataFrame:
    return serving.read_table(spark, _base(store))


def writer_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id kept in a streaming checkpoint; a new checkpoint gets a new one."""
    path = f"{checkpoint_dir.rstrip('/')}/count_store_writer"
    if not serving.is_committed(spark, path):
        serving.write_table(spark.createDataFrame([(uuid.uuid4().hex,)], "id string"), path)
    return serving.read_table(spark, path).first()["id"]


def upsert_counts(spark: SparkSession, store: str, changed: DataFrame, batch_id: int, writer: str) -> None:
    """Write the running counts of the words a batch changed.

    ``changed`` holds each changed word's count since the stream began (the
    stream's aggregation state), which makes the write idempotent.
    """
    changed.select("word", F.col("count").cast("bigint")).write.mode("overwrite").parquet(
        f"{_updates(store)}/writer={writer}/batch_id={int(batch_id)}"
    )


def _merged(spark: SparkSession, store: str) -> tuple[int, DataFrame, dict[str, int]]:
    """The current version: its number, (word, count, reached), and the last batch of each writer in it.

    ``reached`` maps each writer to its part of the count.
    """
    folder = f"{store.rstrip('/')}/merged"
    versions = sorted((int(path.rsplit("=", 1)[1]) for path in serving.subfolders(spark, folder)), reverse=True)
    for version in versions:
        batches = f"{folder}/version={version}/batches"
        if serving.is_committed(spark, batches):
            last = {r["writer"]: r["batch_id"] for r in spark.read.schema(BATCH_SCHEMA).parquet(batches).collect()}
            return version, spark.read.schema(MERGED_SCHEMA).parquet(f"{folder}/version={version}/counts"), last
    nothing = F.create_map().cast("map<string,bigint>")
    return 0, read_base(spark, store).select("word", "count", nothing.alias("reached")), {}


def _new_batches(spark: SparkSession, store: str, merged: dict[str, int]) -> list[tuple[str, int, str]]:
    """(writer, batch, folder) of the finished batches that the current version lacks."""
    found = []
    for writer_folder in serving.subfolders(spark, _updates(store)):
        writer = writer_folder.rsplit("=", 1)[1]
        for folder in serving.subfolders(spark, writer_folder):
            batch = int(folder.rsplit("=", 1)[1])
            if batch > merged.get(writer, -1) and serving.is_committed(spark, folder):
                found.append((writer, batch, folder))
    return found


def _current(spark: SparkSession, store: str, counts: DataFrame, batches: list[tuple[str, int, str]]) -> DataFrame:
    """(word, count, reached) of the merged counts together with newer batches."""
    if not batches:
        return counts
    updates = (
        spark.read.schema(COUNT_SCHEMA + ", writer string, batch_id long")
        .option("basePath", _updates(store))
        .parquet(*[folder for *_, folder in batches])
    )
    # Running counts only grow, so the highest is the latest.
    latest = updates.groupBy("word", "writer").agg(F.max("count").alias("n"))
    latest = latest.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("writer", "n"))).alias("latest"))
    none = F.create_map().cast("map<string,bigint>")
    old, new = F.coalesce("reached", none), F.coalesce("latest", none)
    grown = F.aggregate(
        F.map_entries(new), F.lit(0).cast("bigint"), lambda sum_, e: sum_ + e["value"] - F.coalesce(old[e["key"]], F.lit(0))
    )
    kept = F.map_filter(old, lambda writer, _: ~F.map_contains_key(new, writer))
    return counts.join(latest, "word", "full_outer").select(
        "word", (F.coalesce("count", F.lit(0)) + grown).cast("bigint").alias("count"), F.map_concat(kept, new).alias("reached")
    )


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current count of every word in the store: merged counts plus newer batches."""
    _, counts, merged = _merged(spark, store)
    return _current(spark, store, counts, _new_batches(spark, store, merged)).select("word", "count")


def merge_store(spark: SparkSession, store: str) -> None:
    """Bring the store to one row per word, in place; nothing to do when no batch came since the last merge."""
    version, counts, merged = _merged(spark, store)
    batches = _new_batches(spark, store, merged)
    if version and not batches:
        return
    target = f"{store.rstrip('/')}/merged/version={version + 1}"
    serving.write_table(_current(spark, store, counts, batches), f"{target}/counts")
    for writer, batch, _ in batches:
        merged[writer] = max(batch, merged.get(writer, -1))
    serving.write_table(spark.createDataFrame(list(merged.items()), BATCH_SCHEMA), f"{target}/batches")


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows (word, count) that the store holds: those of its current version, and of batches since."""
    _, counts, merged = _merged(spark, store)
    rows = counts.select("word", "count")
    for *_, folder in _new_batches(spark, store, merged):
        rows = rows.unionByName(spark.read.schema(COUNT_SCHEMA).parquet(folder))
    return rows


def compact_store(spark: SparkSession, store: str, new_store: str) -> None:
    """Write a store's current counts as the base of a new store."""
    serving.write_table(read_store(spark, store), _base(new_store))
