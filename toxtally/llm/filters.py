"""Bitmaps of fixed size that drop most rows a later join would drop anyway."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# Numbers in one bucket of Spark's bitmap functions, and its bytes.
_BUCKET, _BYTES = 32768, 4096


class HashFilter:
    """One bit per remainder of a 64-bit hash, set where a column has it.

    Never drops a hash of the column; with more hashes than bits it lets most
    others through, so the join behind it stays necessary.
    """

    def __init__(self, df: DataFrame, column: str, bits: int):
        slot = F.pmod(column, F.lit(bits))
        parts = (
            df.groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
            .collect()  # at most bits / 32768 + 1 rows of 4 KB
        )
        self.size = bits
        self.bits = np.zeros((bits // _BUCKET + 2) * _BYTES, np.uint8)
        for part, packed in parts:
            self.bits[part * _BYTES : part * _BYTES + len(packed)] = np.frombuffer(packed, np.uint8)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        number = np.mod(hashes.view(np.int64), self.size)
        # Spark's bucket b > 0 holds the numbers from 32768 (b - 1) + 1 on, bucket 0 holds 0.
        part = np.where(number > 0, (number - 1) // _BUCKET + 1, 0)
        bit = np.where(number > 0, (number - 1) % _BUCKET, 0)
        return (self.bits[part * _BYTES + bit // 8] >> (bit % 8).astype(np.uint8)) & 1 == 1

    def may_have_column(self, column: str) -> Column:
        """The same test as a column expression."""

        @F.pandas_udf(BooleanType())
        def test(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.may_have(hashes.to_numpy(np.int64)))

        return test(column)
