"""Registry-number checks as Spark column expressions.

A registry number is 2 to 7 digits, a hyphen, 2 digits, a hyphen and one
check digit.  The check digit equals the sum of the other digits, each
multiplied by its position counted from the right starting at 1, modulo 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAS_SHAPE = r"^[0-9]{2,7}-[0-9]{2}-[0-9]\z"

# Problem labels, in the order they are tested.
MISSING = "missing"
NOT_CAS = "not_cas"
BAD_CHECK = "bad_check"
UNREGISTERED = "unregistered"


def has_cas_shape(key: Column) -> Column:
    """True when the key has the digit-hyphen layout of a registry number."""
    return key.rlike(CAS_SHAPE)


def cas_check_digit_ok(key: Column) -> Column:
    """True when the last digit matches the weighted digit sum (shape assumed).

    The digits before the check digit are reversed so that the weight of each
    is its 1-based index; an array ``aggregate`` sums them without any Python.
    """
    body = F.reverse(F.regexp_replace(F.substring_index(key, "-", 2), "-", ""))
    digits = F.split(body, "")
    weighted = F.aggregate(
        F.zip_with(
            digits,
            F.sequence(F.lit(1), F.size(digits)),
            lambda d, i: d.cast("int") * i,
        ),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    check = F.substring(key, -1, 1).cast("int")
    return (weighted % 10) == check
