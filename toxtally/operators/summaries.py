"""Toxicity summaries per category, product name and manufacturer.

Each summary joins rows that carry a registry number to the chemical
profiles with that number and adds up the profile measures per group.  The
profile side is first reduced to one row per registry number holding the
sums over its names, so the join is one-to-one: a product table with a
chemical in a tenth of all rows is joined without multiplying those rows,
AQE's skew-join handling can split the hot key, and the final group-by is
partially aggregated on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.operators.profile import HAZARD_LISTS, chemical_categories
from toxtally.sources import serving

# Measure name and the profile column it sums, in serving-table column order.
MEASURES: tuple[tuple[str, str], ...] = (
    ("numToxic", "isToxic"),
    ("numCancer", "isCancer"),
    ("numEnvOzone", "isEnvOzone"),
    ("numChemicals", "Name"),
    ("numSafe", "isSafe"),
    ("numDevToxin", "isDevToxin"),
    ("numUnknown", "isUnknown"),
    ("numEnvDanger", "isEnvDanger"),
    ("numEnvBioacc", "isEnvBioacc"),
    ("numRepToxin", "isrepToxin"),
    ("numEnvGrnGas", "isEnvGrnGas"),
    ("numEnvPersist", "isEnvPersist"),
    ("sumToxicity", "ToxicityScore"),
)
MEASURE_NAMES = tuple(m for m, _ in MEASURES)

# Profile columns that travel with a member row (everything but the counts).
MEMBER_PROFILE_COLUMNS = ("Name", "isSafe", *(f for _, f, _ in HAZARD_LISTS), "ToxicityScore", "isToxic", "isUnknown")


def profile_sums_by_key(profiles: DataFrame) -> DataFrame:
    """One row per registry number with each measure summed over its names.

    ``numChemicals`` counts the names that are not null, exactly as a count
    over the joined rows would.
    """
    aggs = []
    for measure, source in MEASURES:
        if source == "Name":
            aggs.append(F.count("Name").alias(measure))
        else:
            aggs.append(F.sum(F.col(source).cast("bigint")).alias(measure))
    return profiles.groupBy("CASRN").agg(*aggs)


def summarize(rows: DataFrame, key: str, profiles: DataFrame) -> DataFrame:
    """Sum the profile measures over ``rows`` joined to ``profiles`` on CASRN.

    ``rows`` holds one row per occurrence (repeats count again) with columns
    ``CASRN`` and ``key``; rows whose key has no profile drop.
    """
    sums = serving.stored(profile_sums_by_key(profiles), "profile-sums")
    joined = rows.select("CASRN", key).join(sums, "CASRN", "inner")
    return joined.groupBy(key).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURE_NAMES]).select(
        key, *MEASURE_NAMES
    )


def category_summary(chemcat: DataFrame, profiles: DataFrame) -> DataFrame:
    """The categories serving table: measures per category row group."""
    return summarize(chemcat, "category", profiles)


def category_summary_at_depth(uses: DataFrame, profiles: DataFrame, depth: int = 2) -> DataFrame:
    """Measures per category taken to ``depth`` levels of the descriptor."""
    return summarize(chemical_categories(uses, depth), "category", profiles)


def product_summary(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """The product summary serving table: measures per product name.

    ``products`` is the cleaned products table; every row counts, so a
    chemical listed twice for a product is counted twice.
    """
    return summarize(products, "ProductName", profiles)


def manufacturer_summary(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """Measures per lower-cased manufacturer over every product row."""
    return summarize(products, "Manufacturer", profiles)


def category_members(chemcat: DataFrame, profiles: DataFrame) -> DataFrame:
    """Category rows with the profile of each of their chemicals' names."""
    prof = profiles.select("CASRN", *MEMBER_PROFILE_COLUMNS)
    return chemcat.join(prof, "CASRN", "inner").select("CASRN", "category", *MEMBER_PROFILE_COLUMNS)


def product_ingredient_profiles(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every product row with the profile of each of its chemical's names."""
    prof = serving.stored(profiles.select("CASRN", *MEMBER_PROFILE_COLUMNS), "profiles")
    return products.join(prof, "CASRN", "inner").select(
        "CASRN", "ProductName", "Manufacturer", *MEMBER_PROFILE_COLUMNS
    )


def _measures_sql(source_alias: str) -> str:
    parts = []
    for measure, source in MEASURES:
        if source == "Name":
            parts.append(f"CAST(count({source_alias}.Name) AS BIGINT) AS {measure}")
        else:
            parts.append(f"CAST(sum({source_alias}.{source}) AS BIGINT) AS {measure}")
    return ",\n  ".join(parts)


def summary_sql(rows_sql: str, key: str, profile_view: str = "profile") -> str:
    """Reference SQL for a summary of ``rows_sql`` (with ``CASRN`` and ``key``)."""
    return f"""
SELECT r.{key} AS {key},
  {_measures_sql('p')}
FROM ({rows_sql}) r JOIN {profile_view} p ON p.CASRN = r.CASRN
GROUP BY r.{key}
"""


def category_rows_sql(depth: int = 1) -> str:
    """Reference SQL for the distinct (CASRN, category) rows at a depth."""
    if depth == 1:
        cat = "split_part(trim(Description_CPCAT, ' '), ' ', 1)"
    else:
        # Up to the depth-th space: join the first ``depth`` pieces back together.
        cat = (
            f"array_to_string(list_slice(string_split(trim(Description_CPCAT, ' '), ' '), 1, {depth}), ' ')"
        )
    return f"SELECT DISTINCT trim(CASRN, ' ') AS CASRN, {cat} AS category FROM chemical_uses"


PRODUCT_ROWS_SQL = (
    "SELECT trim(CASRN, ' ') AS CASRN, lower(ProductName) AS ProductName, "
    "lower(Manufacturer) AS Manufacturer FROM product_ingredients"
)

_PROFILE_COLS_SQL = ", ".join(f"p.{c}" for c in MEMBER_PROFILE_COLUMNS)

CATEGORY_MEMBERS_SQL = f"""
SELECT r.CASRN, r.category, {_PROFILE_COLS_SQL}
FROM ({category_rows_sql(1)}) r JOIN profile p ON p.CASRN = r.CASRN
"""

PRODUCT_INGREDIENT_PROFILES_SQL = f"""
SELECT r.CASRN, r.ProductName, r.Manufacturer, {_PROFILE_COLS_SQL}
FROM ({PRODUCT_ROWS_SQL}) r JOIN profile p ON p.CASRN = r.CASRN
"""
