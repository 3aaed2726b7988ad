"""Message and word-count jobs, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``messages.parquet`` (the delivered feed) and
``word_tally.parquet`` (counts stored by an earlier run).  Streaming jobs read
the feed folder as a file stream, run until the available input is consumed
(``availableNow``) with their checkpoint and output in a fresh folder under
``spark.checkpoint.dir``, and return what they wrote, read back.  Batch jobs
apply the same DataFrame stages to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toxtally.operators import tokens as tok
from toxtally.operators import words as wd
from toxtally.sources import count_store, serving
from toxtally.sources.raw import read_raw, table_path
from toxtally.streaming import messages as msg
from toxtally.streaming import word_count as wc

# The feed's files inside a data folder.
MESSAGE_GLOB = "messages*.parquet"

# Default arguments of the parameterised lookups.
DEFAULT_LOOKUP_WORD = "The"
DEFAULT_COUNT_RANGE = (5000, 50000)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(msg.MESSAGE_SCHEMA).parquet(table_path(data_dir, "messages"))


def _tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "word_tally")


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.read_message_stream(spark, data_dir, MESSAGE_GLOB)


# Stored word counts ------------------------------------------------------------


def word_lookup_job(spark: SparkSession, data_dir: str, w: str = DEFAULT_LOOKUP_WORD) -> DataFrame:
    return wd.word_lookup(_tally(spark, data_dir), w)


def word_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.word_listing(_tally(spark, data_dir))


def words_in_count_range_job(
    spark: SparkSession, data_dir: str, lo: int = DEFAULT_COUNT_RANGE[0], hi: int = DEFAULT_COUNT_RANGE[1]
) -> DataFrame:
    return wd.words_in_count_range(_tally(spark, data_dir), lo, hi)


def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.top_words(_tally(spark, data_dir))


def word_count_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.word_count_histogram(_tally(spark, data_dir))


def approx_word_count_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.approx_word_count_quantiles(_tally(spark, data_dir))


# Tokenizer stages over the message table ----------------------------------------


def split_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.split_words(_messages(spark, data_dir))


def drop_markup_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.drop_markup_words(tok.split_words(_messages(spark, data_dir)))


def strip_punctuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.strip_punctuation(tok.drop_markup_words(tok.split_words(_messages(spark, data_dir))))


def keep_ascii_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.keep_ascii_words(tok.split_words(_messages(spark, data_dir)))


def tokenize_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.tokenize_messages(_messages(spark, data_dir))


def word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.word_counts(_messages(spark, data_dir))


def word_count_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.word_count_updates(tok.tokenize_messages(tok.track_filter(_messages(spark, data_dir))))


def hourly_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into hourly counts; returns every hour, closed or open.

    Closed hours were written once by the stream; the hours the watermark
    has not closed yet are read from the stream's state.
    """
    work = serving.new_work_dir(spark, "hourly")
    wc.hourly_word_count_stream(spark, data_dir, f"{work}/out", f"{work}/checkpoint", MESSAGE_GLOB)
    return wc.read_hourly_counts(spark, f"{work}/out", f"{work}/checkpoint")


def trending_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each hour that are used far more than in the day before."""
    return wd.trending_words(hourly_word_counts_job(spark, data_dir))


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.approx_distinct_words(tok.tokenize_messages(tok.message_intake(_messages(spark, data_dir))))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tok.approx_top_words(tok.tokenize_messages(tok.message_intake(_messages(spark, data_dir))))


# Streaming jobs --------------------------------------------------------------


def message_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = serving.new_work_dir(spark, "intake")
    msg.run_to_parquet(tok.message_intake(_stream(spark, data_dir)), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(msg.MESSAGE_SCHEMA).parquet(f"{work}/out")


def track_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = serving.new_work_dir(spark, "tracked")
    msg.run_to_parquet(tok.track_filter(_stream(spark, data_dir)), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(msg.MESSAGE_SCHEMA).parquet(f"{work}/out")


def dedup_message_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = serving.new_work_dir(spark, "dedup")
    return msg.run_dedup(spark, data_dir, f"{work}/out", f"{work}/checkpoint", MESSAGE_GLOB)


def message_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    work = serving.new_work_dir(spark, "quarantine")
    return msg.run_quarantine(
        spark, data_dir, f"{work}/passed", f"{work}/quarantine", f"{work}/checkpoint", MESSAGE_GLOB
    )


def late_message_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the times of all deliveries aside, then report per hour how many came too late."""
    work = serving.new_work_dir(spark, "late")
    times = _stream(spark, data_dir).select("created_at", "received_at")
    msg.run_to_parquet(times, f"{work}/out", f"{work}/checkpoint")
    return msg.late_message_report(spark.read.schema("created_at timestamp, received_at timestamp").parquet(f"{work}/out"))


def _stream_into_store(spark: SparkSession, data_dir: str, initial: DataFrame | None) -> DataFrame:
    work = serving.new_work_dir(spark, "wordcount")
    store = f"{work}/store"
    wc.stream_word_counts(spark, data_dir, store, f"{work}/checkpoint", MESSAGE_GLOB, initial=initial)
    return count_store.read_store(spark, store)


def stream_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_into_store(spark, data_dir, None)


def resume_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue the stored tally: the store starts from ``word_tally``."""
    return _stream_into_store(spark, data_dir, _tally(spark, data_dir))


def compact_count_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue the stored tally, merging the store as batches arrive and at the end; returns its rows."""
    work = serving.new_work_dir(spark, "wordcount")
    store = f"{work}/store"
    wc.stream_word_counts(
        spark, data_dir, store, f"{work}/checkpoint", MESSAGE_GLOB, initial=_tally(spark, data_dir), merge_every=1
    )
    count_store.merge_store(spark, store)
    return count_store.stored_rows(spark, store)


def tracked_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.top_words(_stream_into_store(spark, data_dir, None))
