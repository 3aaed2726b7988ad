"""Expand a count into that many rows without overloading one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers generated per chunk.
EXPAND_CHUNK = 100_000


def expand_sequence(df: DataFrame, n_col: str, out_col: str, keys: list[str], chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per number 1..n of each input row, carrying ``keys``.

    The range of each row is cut into chunks of at most ``chunk`` numbers and
    the chunks are hash-spread over tasks before expansion, so a row whose
    ``n`` is a third of all output is expanded by many tasks, not one.
    Rows with ``n`` below 1 give nothing.
    """
    n = F.col(n_col).cast("bigint")
    chunks = (
        df.where(n >= 1)
        .select(
            *keys,
            n.alias("__n"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))).alias("__chunk"),
        )
        .repartition(*keys, "__chunk")
    )
    start = F.col("__chunk") * chunk + 1
    end = F.least(F.col("__n"), (F.col("__chunk") + 1) * chunk)
    return chunks.select(*keys, F.explode(F.sequence(start, end)).alias(out_col))
