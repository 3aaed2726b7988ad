"""Message text to countable words, and counts over those words.

Each stage is a plain DataFrame transformation, so the same code runs on a
static table and on a streaming DataFrame.  Tokens are produced with
``explode(split(...))`` and then filtered row by row with built-in
expressions, which keeps the whole pipeline inside whole-stage code
generation; no Python runs per message or per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxtally.functions.text import is_ascii_word, is_markup, split_tokens, strip_token, tracked_message
from toxtally.operators.expand import expand_sequence


def message_intake(messages: DataFrame) -> DataFrame:
    """Every delivery that carries text (neither null nor empty)."""
    return messages.where(F.col("text").isNotNull() & (F.col("text") != ""))


def track_filter(messages: DataFrame, language: str = "en") -> DataFrame:
    """English deliveries holding a tracked word as a whole piece, any case."""
    return message_intake(messages).where((F.col("lang") == language) & tracked_message("text"))


def split_words(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per lower-cased whitespace-separated token, repeats kept."""
    return messages.select(*keep, F.explode(split_tokens("text")).alias("word")).where(F.col("word") != "")


def drop_markup_words(words: DataFrame) -> DataFrame:
    """Drop hashtag, mention, retweet and link tokens."""
    return words.where(~is_markup(F.col("word")))


def strip_punctuation(words: DataFrame) -> DataFrame:
    """Strip the fixed punctuation set from both ends; empty results stay."""
    return words.withColumn("word", strip_token(F.col("word")))


def keep_ascii_words(words: DataFrame) -> DataFrame:
    """Drop empty tokens and tokens with any character above U+007F."""
    return words.where(is_ascii_word(F.col("word")))


def tokenize_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Split, drop markup, strip punctuation, keep non-empty ASCII words."""
    return keep_ascii_words(strip_punctuation(drop_markup_words(split_words(messages, keep))))


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences per word (partially aggregated before the shuffle)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts(messages: DataFrame) -> DataFrame:
    """Counts of every word in every message with text, all languages."""
    return count_words(tokenize_messages(message_intake(messages)))


def tracked_word_counts(messages: DataFrame) -> DataFrame:
    """Counts of the words of tracked English messages."""
    return count_words(tokenize_messages(track_filter(messages)))


def word_count_updates(words: DataFrame) -> DataFrame:
    """Every running count a word reaches: (w, 1), (w, 2), ... (w, n).

    The k-th occurrence of a word, in whatever order the feed delivers them,
    takes running count k, so the rows are exactly 1..n per word.  They are
    generated from each word's total in bounded chunks spread over tasks, so
    a word holding a third of all occurrences is not expanded by one task.
    """
    return expand_sequence(count_words(words), "count", "count", ["word"])


def hourly_word_counts(words: DataFrame, lateness: str = "7 hours") -> DataFrame:
    """Occurrences per UTC hour of writing time and word.

    ``words`` needs a ``created_at`` column.  On a stream the watermark lets
    an hour be emitted once rows written in it can no longer arrive.
    """
    if words.isStreaming:
        words = words.withWatermark("created_at", lateness)
    return (
        words.groupBy(F.window("created_at", "1 hour").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), "word", "count")
    )


# Relative standard deviation of the vocabulary sketch: the 2% tolerance is
# four standard errors away.
DISTINCT_WORDS_RSD = 0.005


def approx_distinct_words(words: DataFrame) -> DataFrame:
    """Estimated distinct words (HyperLogLog++) and the exact token count."""
    return words.agg(
        F.approx_count_distinct("word", rsd=DISTINCT_WORDS_RSD).cast("double").alias("estWords"),
        F.count(F.lit(1)).alias("estTokens"),
    )


def approx_top_words(words: DataFrame, min_share: float = 0.001, floor_share: float = 0.0008) -> DataFrame:
    """Words holding at least ``min_share`` of all occurrences.

    A frequent-items pass (bounded summaries per task, merged once) yields a
    candidate set that contains every word above ``floor_share`` and has at
    most ``1 / floor_share`` entries, so it is broadcast with a proven size
    bound.  A second pass counts only the candidates: every other word falls
    into one null group, which map-side combining reduces to a row per task,
    and the total of all groups is the number of occurrences.  No exact count
    of the whole vocabulary is built.  A word is returned when its count
    reaches the midpoint of the two shares.
    """
    candidates = words.stat.freqItems(["word"], support=floor_share).select(
        F.explode("word_freqItems").alias("word"), F.lit(True).alias("is_candidate")
    )
    grouped = (
        words.join(F.broadcast(candidates), "word", "left")
        .select(F.when(F.col("is_candidate"), F.col("word")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    # At most 1 / floor_share + 1 rows remain, so the total is a window over
    # that bounded result rather than a second pass over the words.
    total = F.sum("cnt").over(Window.partitionBy())
    cut = (min_share + floor_share) / 2
    return (
        grouped.withColumn("n", total)
        .where(F.col("word").isNotNull() & (F.col("cnt") >= F.col("n") * cut))
        .select("word", F.col("cnt").cast("double").alias("estCount"))
    )


# Reference SQL (DuckDB) for the tokenizer over a ``messages`` view.  The
# whitespace class, strip set and prefixes are those of the Spark version.
def tokenize_messages_sql(keep: str = "msg_id", where: str = "") -> str:
    """Tokenizer SQL carrying the columns ``keep``, with an extra row filter."""
    return rf"""
WITH split AS (
  SELECT {keep}, unnest(regexp_split_to_array(lower(text),
    '[\t-\r\x1c-\x20\x{{85}}\x{{a0}}\x{{1680}}\x{{180e}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+')) AS word
  FROM messages WHERE text IS NOT NULL AND text <> '' {where}
), kept AS (
  SELECT {keep}, word FROM split
  WHERE word <> '' AND NOT (starts_with(word, '#') OR starts_with(word, '@')
                            OR starts_with(word, 'rt') OR starts_with(word, 'http'))
), stripped AS (
  SELECT {keep}, trim(word, '"?><,''.:;)') AS word FROM kept
)
SELECT {keep}, word FROM stripped
WHERE word <> '' AND NOT regexp_matches(word, '[^\x00-\x7F]')
"""


# English messages holding a tracked word as a whole piece, any case (RE2).
TRACKED_MESSAGES_WHERE = (
    r"AND lang = 'en' AND regexp_matches(text, '(?i)(^|[^\pL\pN_])(a|the|i|you|u)([^\pL\pN_]|$)')"
)

TOKENIZE_MESSAGES_SQL = tokenize_messages_sql()

WORD_COUNTS_SQL = (
    "SELECT word, CAST(count(*) AS BIGINT) AS count FROM (" + TOKENIZE_MESSAGES_SQL + ") GROUP BY word"
)

HOURLY_WORD_COUNTS_SQL = (
    "SELECT date_trunc('hour', created_at) AS window_start, word, CAST(count(*) AS BIGINT) AS count FROM ("
    + tokenize_messages_sql("msg_id, created_at", TRACKED_MESSAGES_WHERE)
    + ") GROUP BY 1, 2"
)
