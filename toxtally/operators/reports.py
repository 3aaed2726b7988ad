"""Ranked reports, searches and listings over the serving tables.

Every report is a filter followed by ``orderBy(...).limit(k)``, which Spark
plans as ``TakeOrderedAndProject``: each task keeps its own top ``k`` and only
those rows reach the final merge, so the cost is one scan no matter how
large the table.  Ties are broken on the table key, ascending with nulls
first, so the ``k`` rows returned are always the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.functions.text import contains_pattern
from toxtally.operators.profile import HAZARD_LISTS

CHEMICAL_REPORT_COLUMNS = ("CASRN", "Name", "numCategories", "numProducts", "ToxicityScore")
PRODUCT_MIX_COLUMNS = ("numChemicals", "numToxic", "numSafe", "numUnknown")


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def _asc(c: str):
    return F.col(c).asc_nulls_first()


def top_k(df: DataFrame, order: list, k: int, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (a distributed top-k)."""
    out = df.orderBy(*order).limit(k)
    return out.select(*columns) if columns else out


def top_carcinogens(chemicals: DataFrame, k: int = 10) -> DataFrame:
    """Carcinogens used in the most categories."""
    return top_k(
        chemicals.where(F.col("isCancer") == 1),
        [_desc("numCategories"), _asc("CASRN"), _asc("Name")],
        k,
        CHEMICAL_REPORT_COLUMNS,
    )


def top_reproductive_toxins(chemicals: DataFrame, k: int = 10) -> DataFrame:
    """Reproductive toxins found in the most product rows."""
    return top_k(
        chemicals.where(F.col("isrepToxin") == 1),
        [_desc("numProducts"), _asc("CASRN"), _asc("Name")],
        k,
        CHEMICAL_REPORT_COLUMNS,
    )


def top_toxic_chemicals(chemicals: DataFrame, k: int = 10) -> DataFrame:
    """Chemicals with the highest toxicity score, then the widest use."""
    return top_k(
        chemicals,
        [_desc("ToxicityScore"), _desc("numCategories"), _desc("numProducts"), _asc("CASRN"), _asc("Name")],
        k,
        CHEMICAL_REPORT_COLUMNS,
    )


def top_greenhouse_categories(categories: DataFrame, k: int = 10) -> DataFrame:
    """Categories holding the most greenhouse-gas chemicals."""
    return top_k(categories, [_desc("numEnvGrnGas"), _asc("category")], k, ("category", "numEnvGrnGas"))


def top_safe_categories(categories: DataFrame, k: int = 10) -> DataFrame:
    """Categories without a toxic chemical that hold the most safe ones."""
    return top_k(
        categories.where(F.col("numToxic") == 0),
        [_desc("numSafe"), _asc("category")],
        k,
        ("category", "numSafe"),
    )


def top_products_by_chemicals(productsummary: DataFrame, k: int = 10) -> DataFrame:
    """Product names with the most ingredient rows, then the most toxic ones."""
    return top_k(
        productsummary,
        [_desc("numChemicals"), _desc("numToxic"), _asc("ProductName")],
        k,
        ("ProductName", *PRODUCT_MIX_COLUMNS),
    )


def most_toxic_products(productsummary: DataFrame, k: int = 10) -> DataFrame:
    """Product names with the highest summed toxicity."""
    return top_k(
        productsummary,
        [_desc("sumToxicity"), _asc("ProductName")],
        k,
        ("ProductName", "sumToxicity", *PRODUCT_MIX_COLUMNS),
    )


def least_toxic_products(productsummary: DataFrame, k: int = 10) -> DataFrame:
    """Product names with the lowest summed toxicity (unknown ties with safe)."""
    return top_k(
        productsummary,
        [F.col("sumToxicity").asc_nulls_first(), _asc("ProductName")],
        k,
        ("ProductName", "sumToxicity", *PRODUCT_MIX_COLUMNS),
    )


def search_chemicals(chemicals: DataFrame, term: str, k: int = 10) -> DataFrame:
    """Chemicals whose name contains ``term`` (SQL LIKE), most toxic first."""
    return top_k(
        chemicals.where(contains_pattern("Name", term)),
        [_desc("ToxicityScore"), _desc("numProducts"), _asc("CASRN"), _asc("Name")],
        k,
    )


def search_categories(categories: DataFrame, term: str, k: int = 10) -> DataFrame:
    """Categories whose name contains ``term`` (SQL LIKE), most toxic first."""
    return top_k(
        categories.where(contains_pattern("category", term)),
        [_desc("sumToxicity"), _asc("category")],
        k,
    )


def search_products(productsummary: DataFrame, term: str, k: int = 10) -> DataFrame:
    """Product names containing ``term`` (SQL LIKE), most toxic first."""
    return top_k(
        productsummary.where(contains_pattern("ProductName", term)),
        [_desc("sumToxicity"), _asc("ProductName")],
        k,
    )


def untested_high_exposure_chemicals(chemicals: DataFrame, k: int = 100) -> DataFrame:
    """Chemicals on no list, ranked by use, as candidates for testing."""
    return top_k(
        chemicals.where(F.col("isUnknown") == 1),
        [_desc("numProducts"), _desc("numCategories"), _asc("CASRN"), _asc("Name")],
        k,
        ("CASRN", "Name", "numCategories", "numProducts"),
    )


def toxicity_overview(chemicals: DataFrame) -> DataFrame:
    """One row of totals over the chemical profiles."""

    def n(cond):
        return F.count(F.when(cond, 1)).alias

    return chemicals.agg(
        F.count(F.lit(1)).alias("numChemicals"),
        n(F.col("isToxic") == 1)("numToxic"),
        n(F.col("isSafe") == 1)("numSafe"),
        n(F.col("isUnknown") == 1)("numUnknown"),
        n((F.col("isSafe") == 1) & (F.col("isToxic") == 1))("numSafeAndToxic"),
        n(F.col("numProducts") == 0)("numNoProduct"),
        n(F.col("numCategories") == 0)("numNoCategory"),
    )


def chemicals_without_products(chemicals: DataFrame) -> DataFrame:
    """Registered chemicals that appear in no product."""
    return chemicals.where(F.col("numProducts") == 0).select(
        "CASRN", "Name", "numCategories", "ToxicityScore", "isSafe"
    )


def safe_and_toxic_conflicts(chemicals: DataFrame) -> DataFrame:
    """Chemicals rated safe that are also on a hazard list."""
    return chemicals.where((F.col("isSafe") == 1) & (F.col("isToxic") == 1)).select(
        "CASRN", "Name", "ToxicityScore"
    )


def products_with_chemical(products: DataFrame, casrn: str) -> DataFrame:
    """Distinct (product, manufacturer) pairs listing one registry number."""
    key = casrn.strip(" ")
    return (
        products.where(F.col("CASRN") == F.lit(key))
        .groupBy("ProductName", "Manufacturer")
        .agg(F.count(F.lit(1)).alias("numRows"))
    )


def top_toxic_manufacturers(manufacturers: DataFrame, k: int = 10) -> DataFrame:
    """Manufacturers whose product rows carry the highest summed toxicity."""
    return top_k(
        manufacturers,
        [_desc("sumToxicity"), _desc("numToxic"), _asc("Manufacturer")],
        k,
        ("Manufacturer", "sumToxicity", *PRODUCT_MIX_COLUMNS),
    )


def category_toxic_share(categories: DataFrame) -> DataFrame:
    """Share of each category's chemical rows that are toxic, highest first.

    Categories whose rows all lack a name (``numChemicals`` 0) have no share.
    """
    share = F.when(F.col("numChemicals") > 0, F.col("numToxic") / F.col("numChemicals"))
    return categories.select(
        "category", "numChemicals", "numToxic", "numSafe", "numUnknown", share.alias("toxicShare")
    ).orderBy(F.col("toxicShare").desc_nulls_last(), _desc("numChemicals"), _asc("category"))


def hazard_list_overlap(chemicals: DataFrame) -> DataFrame:
    """Profiles on both of each pair of hazard lists (and on each list alone).

    One aggregate of conditional counts over the profile, one per pair of
    lists with the diagonal giving each list's size, turned into rows; no
    pairs are formed per chemical.
    """
    pairs = [
        (a, fa, b, fb)
        for i, (a, fa, _) in enumerate(HAZARD_LISTS)
        for (b, fb, _) in HAZARD_LISTS[i:]
    ]
    counts = chemicals.agg(
        *[F.count(F.when((F.col(fa) == 1) & (F.col(fb) == 1), 1)).alias(f"{a}__{b}") for a, fa, b, fb in pairs]
    )
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("list_a"), F.lit(b).alias("list_b"), F.col(f"{a}__{b}").alias("numChemicals"))
            for a, _, b, _ in pairs
        ]
    )
    return counts.select(F.inline(rows))


# Reference SQL (DuckDB) for the fixed reports, over views named ``profile``,
# ``categories`` and ``productsummary``.
TOP_CARCINOGENS_SQL = """
SELECT CASRN, Name, numCategories, numProducts, ToxicityScore FROM profile
WHERE isCancer = 1 ORDER BY numCategories DESC, CASRN ASC NULLS FIRST, Name ASC NULLS FIRST LIMIT 10
"""
TOP_REPRODUCTIVE_TOXINS_SQL = """
SELECT CASRN, Name, numCategories, numProducts, ToxicityScore FROM profile
WHERE isrepToxin = 1 ORDER BY numProducts DESC, CASRN ASC NULLS FIRST, Name ASC NULLS FIRST LIMIT 10
"""
TOP_TOXIC_CHEMICALS_SQL = """
SELECT CASRN, Name, numCategories, numProducts, ToxicityScore FROM profile
ORDER BY ToxicityScore DESC, numCategories DESC, numProducts DESC, CASRN ASC NULLS FIRST,
         Name ASC NULLS FIRST LIMIT 10
"""
TOP_GREENHOUSE_CATEGORIES_SQL = """
SELECT category, numEnvGrnGas FROM categories
ORDER BY numEnvGrnGas DESC, category ASC NULLS FIRST LIMIT 10
"""
TOP_SAFE_CATEGORIES_SQL = """
SELECT category, numSafe FROM categories WHERE numToxic = 0
ORDER BY numSafe DESC, category ASC NULLS FIRST LIMIT 10
"""
TOP_PRODUCTS_BY_CHEMICALS_SQL = """
SELECT ProductName, numChemicals, numToxic, numSafe, numUnknown FROM productsummary
ORDER BY numChemicals DESC, numToxic DESC, ProductName ASC NULLS FIRST LIMIT 10
"""
MOST_TOXIC_PRODUCTS_SQL = """
SELECT ProductName, sumToxicity, numChemicals, numToxic, numSafe, numUnknown FROM productsummary
ORDER BY sumToxicity DESC, ProductName ASC NULLS FIRST LIMIT 10
"""
LEAST_TOXIC_PRODUCTS_SQL = """
SELECT ProductName, sumToxicity, numChemicals, numToxic, numSafe, numUnknown FROM productsummary
ORDER BY sumToxicity ASC, ProductName ASC NULLS FIRST LIMIT 10
"""
UNTESTED_HIGH_EXPOSURE_SQL = """
SELECT CASRN, Name, numCategories, numProducts FROM profile WHERE isUnknown = 1
ORDER BY numProducts DESC, numCategories DESC, CASRN ASC NULLS FIRST, Name ASC NULLS FIRST LIMIT 100
"""
TOXICITY_OVERVIEW_SQL = """
SELECT count(*) AS numChemicals,
  count(*) FILTER (WHERE isToxic = 1) AS numToxic,
  count(*) FILTER (WHERE isSafe = 1) AS numSafe,
  count(*) FILTER (WHERE isUnknown = 1) AS numUnknown,
  count(*) FILTER (WHERE isSafe = 1 AND isToxic = 1) AS numSafeAndToxic,
  count(*) FILTER (WHERE numProducts = 0) AS numNoProduct,
  count(*) FILTER (WHERE numCategories = 0) AS numNoCategory
FROM profile
"""
CHEMICALS_WITHOUT_PRODUCTS_SQL = """
SELECT CASRN, Name, numCategories, ToxicityScore, isSafe FROM profile WHERE numProducts = 0
"""
SAFE_AND_TOXIC_CONFLICTS_SQL = """
SELECT CASRN, Name, ToxicityScore FROM profile WHERE isSafe = 1 AND isToxic = 1
"""


def search_sql(view: str, column: str, order: str) -> str:
    """Reference SQL for a search; ``$term`` is bound as a prepared parameter."""
    return (
        f"SELECT * FROM {view} WHERE {column} LIKE '%' || $term || '%' ESCAPE '\\' "
        f"ORDER BY {order} LIMIT 10"
    )

TOP_TOXIC_MANUFACTURERS_SQL = """
SELECT Manufacturer, sumToxicity, numChemicals, numToxic, numSafe, numUnknown FROM manufacturers
ORDER BY sumToxicity DESC, numToxic DESC, Manufacturer ASC NULLS FIRST LIMIT 10
"""
CATEGORY_TOXIC_SHARE_SQL = """
SELECT category, numChemicals, numToxic, numSafe, numUnknown,
       CASE WHEN numChemicals > 0 THEN numToxic / numChemicals END AS toxicShare
FROM categories
ORDER BY toxicShare DESC NULLS LAST, numChemicals DESC, category ASC NULLS FIRST
"""


def _hazard_list_overlap_sql() -> str:
    parts = []
    for i, (a, fa, _) in enumerate(HAZARD_LISTS):
        for b, fb, _ in HAZARD_LISTS[i:]:
            parts.append(
                f"SELECT '{a}' AS list_a, '{b}' AS list_b, "
                f"CAST(count(*) FILTER (WHERE {fa} = 1 AND {fb} = 1) AS BIGINT) AS numChemicals FROM profile"
            )
    return "\nUNION ALL\n".join(parts)


HAZARD_LIST_OVERLAP_SQL = _hazard_list_overlap_sql()
