"""Registry-number checks and the data-quality reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from toxtally.functions.cas import has_cas_shape
from toxtally.functions import cas

# Made-up keys: valid numbers, a wrong check digit, wrong shapes, a
# substance id, non-ASCII digits and blanks.
KEY_CASES = [
    ("50-00-0", None),
    ("7732-18-5", None),
    ("7732-18-4", cas.BAD_CHECK),
    ("1-23-4", cas.NOT_CAS),
    ("12345678-12-3", cas.NOT_CAS),
    ("EDF-123", cas.NOT_CAS),
    ("٧٧٣٢-١٨-٥", cas.NOT_CAS),
    ("", cas.MISSING),
    (None, cas.MISSING),
]


def test_registry_number_with_a_line_break_is_not_one(spark):
    keys = spark.createDataFrame([("50-00-0",), ("50-00-0\n",)], "key string")
    assert [r[0] for r in keys.select(has_cas_shape(F.col("key"))).collect()] == [True, False]
