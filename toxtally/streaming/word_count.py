"""Restart-safe running word counts over the tracked message feed.

The stream keeps tracked English messages, turns them into words and counts
each word with Spark's stateful streaming aggregation; the state lives in
the checkpoint, so a restart continues from the last committed batch.  In
update mode every micro-batch yields the words it changed with their running
counts, and ``foreachBatch`` upserts those absolute counts into the count
store, which makes a replayed batch harmless.  The state grows with the
vocabulary, not the feed; the RocksDB state store keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.operators.tokens import count_words, hourly_word_counts, tokenize_messages, track_filter
from toxtally.sources import count_store
from toxtally.streaming.messages import read_message_stream, require_rocksdb_state, run_batches, run_to_parquet


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (takes effect for new checkpoints)."""
    require_rocksdb_state(spark)


def tracked_word_stream(messages: DataFrame) -> DataFrame:
    """Running counts of the words of tracked messages (a stateful stream)."""
    return count_words(tokenize_messages(track_filter(messages)))


def stream_word_counts(
    spark: SparkSession,
    source_dir: str,
    store: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    initial: DataFrame | None = None,
    merge_every: int | None = None,
):
    """Stream the feed into the count store; returns the streaming query.

    The store is created on first use, from ``initial`` counts when given
    (counts left by an earlier run), and an existing store is continued,
    never reset.  With ``merge_every`` the store is merged to one row per word
    after every so many batches, while the stream goes on.
    """
    count_store.create_store(spark, store, initial)
    writer = count_store.writer_id(spark, checkpoint_dir)
    counts = tracked_word_stream(read_message_stream(spark, source_dir, glob, max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        count_store.upsert_counts(spark, store, batch, batch_id, writer)
        if merge_every and (batch_id + 1) % merge_every == 0:
            count_store.merge_store(spark, store)

    return run_batches(counts, upsert, checkpoint_dir, available_now, output_mode="update")


def hourly_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    lateness: str = "7 hours",
    available_now: bool = True,
):
    """Append each finished hour's word counts to ``sink_dir``.

    An hour is final once the watermark, the latest writing time seen minus
    ``lateness``, passes its end; only then is it written, exactly once.
    """
    messages = read_message_stream(spark, source_dir, glob, max_files_per_trigger)
    words = tokenize_messages(track_filter(messages), keep=("msg_id", "created_at"))
    return run_to_parquet(hourly_word_counts(words, lateness), sink_dir, checkpoint_dir, available_now)


def read_hourly_counts(spark: SparkSession, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Every hour counted so far: the emitted hours plus those still open.

    Emitted hours are in the sink; hours the watermark has not yet closed
    are still in the aggregation's state, read through Spark's state data
    source.  An hour is in one place or the other, never both.
    """
    emitted = spark.read.schema("window_start timestamp, word string, count bigint").parquet(sink_dir)
    open_hours = spark.read.format("statestore").load(checkpoint_dir).select(
        F.col("key.window.start").alias("window_start"),
        F.col("key.word").alias("word"),
        F.col("value.count").cast("bigint").alias("count"),
    )
    return emitted.unionByName(open_hours)
