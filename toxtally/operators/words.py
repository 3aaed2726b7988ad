"""Queries over a stored word-count table (``word``, ``count``).

Lookups and range filters are pushed down to the Parquet scan; listings are
a global sort, top-k is a per-task top-k with one final merge, and the
distribution summaries are single aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def word_lookup(counts: DataFrame, w: str) -> DataFrame:
    """The row of one word (case-folded, not trimmed); all rows for ``''``."""
    if w == "":
        return word_listing(counts)
    return counts.where(F.col("word") == F.lower(F.lit(w)))


def word_listing(counts: DataFrame) -> DataFrame:
    """Every row, by word in code-point order."""
    return counts.orderBy(F.col("word").asc())


def words_in_count_range(counts: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows with ``lo <= count <= hi``; empty when ``lo > hi``."""
    return counts.where(F.col("count").between(lo, hi))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words; ties by word, descending."""
    return counts.orderBy(F.col("count").desc(), F.col("word").desc()).limit(k)


def word_count_histogram(counts: DataFrame) -> DataFrame:
    """Words and their total count per power-of-ten bucket of the count.

    The bucket of a positive count is its number of decimal digits minus
    one, computed on the digits rather than a floating-point logarithm so
    exact powers of ten never slip into the bucket below.
    """
    c = F.col("count")
    bucket = F.when(c < 1, F.lit(-1)).otherwise(F.length(c.cast("string")) - 1)
    low = F.when(F.col("bucket") < 0, F.lit(0).cast("bigint")).otherwise(
        F.concat(F.lit("1"), F.repeat(F.lit("0"), F.col("bucket"))).cast("bigint")
    )
    return (
        counts.select(bucket.alias("bucket"), c)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("numWords"), F.sum("count").cast("bigint").alias("totalCount"))
        .select(low.alias("lowCount"), "numWords", "totalCount")
    )


# Quantiles reported by the quantile summary.
COUNT_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Accuracy of the quantile sketch: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_word_count_quantiles(counts: DataFrame, quantiles: tuple[float, ...] = COUNT_QUANTILES) -> DataFrame:
    """Approximate quantiles of the stored counts, one row per quantile."""
    summary = counts.agg(
        F.percentile_approx("count", list(quantiles), QUANTILE_ACCURACY).alias("v")
    )
    rows = F.array(
        *[
            F.struct(F.lit(q).cast("double").alias("quantile"), F.col("v")[i].cast("bigint").alias("value"))
            for i, q in enumerate(quantiles)
        ]
    )
    return summary.select(F.inline(rows))


# Reference SQL (DuckDB) over a ``word_tally`` view.
WORD_LISTING_SQL = "SELECT word, count FROM word_tally ORDER BY word"
TOP_WORDS_SQL = "SELECT word, count FROM word_tally ORDER BY count DESC, word DESC LIMIT 20"
WORD_COUNT_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN count < 1 THEN 0 ELSE pow(10, length(CAST(count AS VARCHAR)) - 1) END AS BIGINT)
         AS lowCount,
       CAST(count(*) AS BIGINT) AS numWords, CAST(sum(count) AS BIGINT) AS totalCount
FROM word_tally GROUP BY 1
"""


def words_in_count_range_sql(lo: int, hi: int) -> str:
    return f"SELECT word, count FROM word_tally WHERE count BETWEEN {int(lo)} AND {int(hi)}"


def trending_words(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each hour used most above their level of the 24 hours before.

    ``hourly`` holds (window_start, word, count), one row per hour and word.  The
    lift compares an hour with a day at the same rate, with one use an hour added
    to the day so that rare words do not lead.  Hours without a full day before
    them are left out.  Only the best of each task are shuffled.
    """
    hour = F.unix_seconds("window_start")
    first = hourly.agg(F.min(hour)).first()[0]
    day_before = Window.partitionBy("word").orderBy(hour).rangeBetween(-24 * 3600, -1)
    lifted = hourly.withColumn("previous", F.coalesce(F.sum("count").over(day_before), F.lit(0))).withColumn(
        "lift", 24 * F.col("count") / (F.col("previous") + 24)
    )
    best = Window.partitionBy("window_start").orderBy(F.desc("lift"), F.desc("count"), "word")
    return (
        lifted.where(hour >= F.lit(first).cast("bigint") + 24 * 3600)
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k)
        .select("window_start", "word", "count", "previous", "lift")
    )


def trending_words_sql(hourly_sql: str, k: int = 10) -> str:
    """Reference SQL for the trending words of ``hourly_sql``."""
    return f"""
WITH hourly AS ({hourly_sql}), lifted AS (
  SELECT *, CAST(coalesce(sum(count) OVER (PARTITION BY word ORDER BY window_start
      RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS BIGINT) AS previous
  FROM hourly
)
SELECT window_start, word, count, previous, 24 * count / (previous + 24) AS lift
FROM lifted WHERE window_start >= (SELECT min(window_start) FROM hourly) + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY lift DESC, count DESC, word) <= {k}
"""
