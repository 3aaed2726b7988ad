"""Chemical toxicity profile: clean the raw tables, count uses, flag lists.

The profile has one row per distinct (registry number, lower-cased name) and
is built as one declarative plan: three aggregates keyed on the registry
number (category counts, product counts, list flags) left-joined to the
cleaned registry.  Each aggregate is already hash-partitioned on ``CASRN`` by
its own shuffle, so the joins add no further exchange for their right sides,
and the product count is partially aggregated on the map side, which keeps a
chemical found in a large share of all products from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.functions.text import leading_words, trim_spaces

# The eight hazard lists: list name in the raw table, 0/1 flag column of the
# profile, and summary measure that sums the flag.
HAZARD_LISTS: tuple[tuple[str, str, str], ...] = (
    ("cancer", "isCancer", "numCancer"),
    ("developmental", "isDevToxin", "numDevToxin"),
    ("reproductive", "isrepToxin", "numRepToxin"),
    ("bioaccumulative", "isEnvBioacc", "numEnvBioacc"),
    ("env_danger", "isEnvDanger", "numEnvDanger"),
    ("greenhouse_gas", "isEnvGrnGas", "numEnvGrnGas"),
    ("ozone_depleting", "isEnvOzone", "numEnvOzone"),
    ("pbt", "isEnvPersist", "numEnvPersist"),
)
HAZARD_FLAGS = tuple(flag for _, flag, _ in HAZARD_LISTS)

# Ratings on the safer-ingredient list that count as safe, matched as
# case-sensitive prefixes of the untrimmed rating.
SAFE_RATING_PREFIXES = ("Green", "Half Green", "Yellow")

PROFILE_COLUMNS = (
    "CASRN",
    "Name",
    "numCategories",
    "numProducts",
    "isSafe",
    *HAZARD_FLAGS,
    "ToxicityScore",
    "isToxic",
    "isUnknown",
)


def clean_chemicals(registry: DataFrame) -> DataFrame:
    """One row per distinct (trimmed ``CASRN``, lower-cased ``Name``).

    ``CODE`` is dropped before de-duplication; names keep their inner and
    outer blanks, and a null name is a value of its own.
    """
    return registry.select(
        trim_spaces("CASRN").alias("CASRN"),
        F.lower("Name").alias("Name"),
    ).distinct()


def chemical_categories(uses: DataFrame, depth: int = 1) -> DataFrame:
    """One row per distinct (trimmed ``CASRN``, leading words of the descriptor).

    With ``depth`` 1 the category is the broad use, the descriptor's first
    word; higher depths keep more levels of the descriptor hierarchy.
    """
    return uses.select(
        trim_spaces("CASRN").alias("CASRN"),
        leading_words("Description_CPCAT", depth).alias("category"),
    ).distinct()


def clean_products(products: DataFrame) -> DataFrame:
    """Every product ingredient row, key trimmed and names lower-cased."""
    return products.select(
        trim_spaces("CASRN").alias("CASRN"),
        F.lower("ProductName").alias("ProductName"),
        F.lower("Manufacturer").alias("Manufacturer"),
    )


def _is_safe_rating(col: str) -> F.Column:
    cond = F.col(col).startswith(SAFE_RATING_PREFIXES[0])
    for prefix in SAFE_RATING_PREFIXES[1:]:
        cond = cond | F.col(col).startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def safe_list(safer: DataFrame) -> DataFrame:
    """Distinct trimmed keys with at least one safe rating, flagged 1."""
    return (
        safer.where(_is_safe_rating("List_Call"))
        .select(trim_spaces("CAS").alias("CAS"))
        .distinct()
        .withColumn("isSafe", F.lit(1))
    )


def hazard_list(hazards: DataFrame, list_name: str) -> DataFrame:
    """Distinct trimmed keys of one hazard list; the flag is 0 for the empty key."""
    key = trim_spaces("CAS_Registry_Number")
    return (
        hazards.where((F.col("list_name") == list_name) & key.isNotNull())
        .select(key.alias("CAS"))
        .distinct()
        .withColumn("flag", (F.col("CAS") != "").cast("int"))
    )


def hazard_flags(hazards: DataFrame) -> DataFrame:
    """One row per non-empty trimmed key with the eight 0/1 hazard flags."""
    key = trim_spaces("CAS_Registry_Number")
    names = [name for name, _, _ in HAZARD_LISTS]
    return (
        hazards.where(F.col("list_name").isin(names) & key.isNotNull() & (key != ""))
        .select(key.alias("CAS"), "list_name")
        .groupBy("CAS")
        .agg(
            *[
                F.max(F.when(F.col("list_name") == name, 1).otherwise(0)).alias(flag)
                for name, flag, _ in HAZARD_LISTS
            ]
        )
    )


def list_flags(safer: DataFrame, hazards: DataFrame) -> DataFrame:
    """Safe flag and the eight hazard flags folded into one row per key.

    The nine lists become one tagged union and one aggregate, so the profile
    needs a single join for all of them instead of nine.
    """
    safe_rows = safer.where(_is_safe_rating("List_Call")).select(
        trim_spaces("CAS").alias("CASRN"), F.lit("safe").alias("list_name")
    )
    hazard_key = trim_spaces("CAS_Registry_Number")
    hazard_rows = hazards.where(
        F.col("list_name").isin([name for name, _, _ in HAZARD_LISTS])
        & hazard_key.isNotNull()
        & (hazard_key != "")
    ).select(hazard_key.alias("CASRN"), "list_name")
    tagged = safe_rows.unionByName(hazard_rows).where(F.col("CASRN").isNotNull())
    flags = [("safe", "isSafe")] + [(name, flag) for name, flag, _ in HAZARD_LISTS]
    return tagged.groupBy("CASRN").agg(
        *[F.max(F.when(F.col("list_name") == name, 1).otherwise(0)).alias(flag) for name, flag in flags]
    )


def category_counts(uses: DataFrame) -> DataFrame:
    """Distinct non-null broad categories per trimmed key of the use table."""
    return chemical_categories(uses).groupBy("CASRN").agg(F.count("category").alias("numCategories"))


def product_counts(products: DataFrame) -> DataFrame:
    """Product rows with a non-null name per trimmed key, repeats counted."""
    return (
        products.select(trim_spaces("CASRN").alias("CASRN"), "ProductName")
        .groupBy("CASRN")
        .agg(F.count("ProductName").alias("numProducts"))
    )


def score_columns() -> list:
    """``ToxicityScore``, ``isToxic`` and ``isUnknown`` as column expressions.

    The score is the unweighted sum of the eight hazard flags; safe and toxic
    may both be 1, and unknown means no hazard and no safe rating.
    """
    score = sum((F.col(flag) for flag in HAZARD_FLAGS[1:]), F.col(HAZARD_FLAGS[0])).cast("int")
    return [
        score.alias("ToxicityScore"),
        (score > 0).cast("int").alias("isToxic"),
        ((score == 0) & (F.col("isSafe") == 0)).cast("int").alias("isUnknown"),
    ]


def score_profile(df: DataFrame) -> DataFrame:
    """Add the score and the two class flags to a table of flags."""
    return df.select("*", *score_columns())


def chemical_profile(
    registry: DataFrame,
    uses: DataFrame,
    products: DataFrame,
    safer: DataFrame,
    hazards: DataFrame,
) -> DataFrame:
    """The chemicals serving table: one toxicity profile per (key, name)."""
    chems = clean_chemicals(registry)
    joined = (
        chems.join(category_counts(uses), "CASRN", "left")
        .join(product_counts(products), "CASRN", "left")
        .join(list_flags(safer, hazards), "CASRN", "left")
    )
    zero_filled = {"numCategories": "bigint", "numProducts": "bigint", "isSafe": "int"}
    zero_filled.update({flag: "int" for flag in HAZARD_FLAGS})
    filled = joined.select(
        "CASRN",
        "Name",
        *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in zero_filled.items()],
    )
    return filled.select(*PROFILE_COLUMNS[:-3], *score_columns())


# Reference SQL (DuckDB) for the profile over the raw tables registered as
# views under their own names.  Tests compare the Spark plan against it.
CHEMICAL_PROFILE_SQL = """
WITH chems AS (
  SELECT DISTINCT trim(CASRN, ' ') AS CASRN, lower(Name) AS Name FROM chemical_registry
), cats AS (
  SELECT DISTINCT trim(CASRN, ' ') AS CASRN,
         split_part(trim(Description_CPCAT, ' '), ' ', 1) AS category
  FROM chemical_uses
), catcount AS (
  SELECT CASRN, count(category) AS n FROM cats GROUP BY CASRN
), prodcount AS (
  SELECT trim(CASRN, ' ') AS CASRN, count(ProductName) AS n FROM product_ingredients GROUP BY 1
), safe AS (
  SELECT DISTINCT trim(CAS, ' ') AS k FROM safer_ingredients
  WHERE starts_with(List_Call, 'Green') OR starts_with(List_Call, 'Half Green')
     OR starts_with(List_Call, 'Yellow')
), haz AS (
  SELECT DISTINCT trim(CAS_Registry_Number, ' ') AS k, list_name FROM hazard_listings
  WHERE CAS_Registry_Number IS NOT NULL AND trim(CAS_Registry_Number, ' ') <> ''
), flagged AS (
  SELECT c.CASRN, c.Name,
    CAST(coalesce(cc.n, 0) AS BIGINT) AS numCategories,
    CAST(coalesce(pc.n, 0) AS BIGINT) AS numProducts,
    CAST(EXISTS (SELECT 1 FROM safe s WHERE s.k = c.CASRN) AS INTEGER) AS isSafe,
    CAST(EXISTS (SELECT 1 FROM haz h WHERE h.k = c.CASRN AND h.list_name = 'cancer') AS INTEGER) AS isCancer,
    CAST(EXISTS (SELECT 1 FROM haz h WHERE h.k = c.CASRN AND h.list_name = 'developmental') AS INTEGER) AS isDevToxin,
    CAST(EXISTS (SELECT 1 FROM haz h WHERE h.k = c.CASRN AND h.list_name = 'reproductive') AS INTEGER) AS isrepToxin,
    CAST(EXISTS (SELECT 1 FROM haz h WHERE h.k = c.CASRN AND h.list_name = 'bioaccumulative') AS INTEGER) AS isEnvBioacc,
    CAST(EXISTS (SELECT 1 FROM haz h WHERE h.k = c.CASRN AND h.list_name = 'env_danger') AS INTEGER) AS isEnvDanger,
    CAST(EXISTS (SELECT 1 FROM haz h WHERE h.k = c.CASRN AND h.list_name = 'greenhouse_gas') AS INTEGER) AS isEnvGrnGas,
    CAST(EXISTS (SELECT 1 FROM haz h WHERE h.k = c.CASRN AND h.list_name = 'ozone_depleting') AS INTEGER) AS isEnvOzone,
    CAST(EXISTS (SELECT 1 FROM haz h WHERE h.k = c.CASRN AND h.list_name = 'pbt') AS INTEGER) AS isEnvPersist
  FROM chems c
  LEFT JOIN catcount cc ON cc.CASRN = c.CASRN
  LEFT JOIN prodcount pc ON pc.CASRN = c.CASRN
), scored AS (
  SELECT *, CAST(isCancer + isDevToxin + isrepToxin + isEnvBioacc + isEnvDanger + isEnvGrnGas
                 + isEnvOzone + isEnvPersist AS INTEGER) AS ToxicityScore
  FROM flagged
)
SELECT *, CAST(ToxicityScore > 0 AS INTEGER) AS isToxic,
       CAST(ToxicityScore = 0 AND isSafe = 0 AS INTEGER) AS isUnknown
FROM scored
"""

CLEAN_CHEMICALS_SQL = (
    "SELECT DISTINCT trim(CASRN, ' ') AS CASRN, lower(Name) AS Name FROM chemical_registry"
)

CHEMICAL_CATEGORIES_SQL = """
SELECT DISTINCT trim(CASRN, ' ') AS CASRN,
       split_part(trim(Description_CPCAT, ' '), ' ', 1) AS category
FROM chemical_uses
"""

CLEAN_PRODUCTS_SQL = """
SELECT trim(CASRN, ' ') AS CASRN, lower(ProductName) AS ProductName,
       lower(Manufacturer) AS Manufacturer
FROM product_ingredients
"""

SAFE_LIST_SQL = """
SELECT DISTINCT trim(CAS, ' ') AS CAS, 1 AS isSafe FROM safer_ingredients
WHERE starts_with(List_Call, 'Green') OR starts_with(List_Call, 'Half Green')
   OR starts_with(List_Call, 'Yellow')
"""

HAZARD_FLAGS_SQL = """
SELECT trim(CAS_Registry_Number, ' ') AS CAS,
  max(CASE WHEN list_name = 'cancer' THEN 1 ELSE 0 END) AS isCancer,
  max(CASE WHEN list_name = 'developmental' THEN 1 ELSE 0 END) AS isDevToxin,
  max(CASE WHEN list_name = 'reproductive' THEN 1 ELSE 0 END) AS isrepToxin,
  max(CASE WHEN list_name = 'bioaccumulative' THEN 1 ELSE 0 END) AS isEnvBioacc,
  max(CASE WHEN list_name = 'env_danger' THEN 1 ELSE 0 END) AS isEnvDanger,
  max(CASE WHEN list_name = 'greenhouse_gas' THEN 1 ELSE 0 END) AS isEnvGrnGas,
  max(CASE WHEN list_name = 'ozone_depleting' THEN 1 ELSE 0 END) AS isEnvOzone,
  max(CASE WHEN list_name = 'pbt' THEN 1 ELSE 0 END) AS isEnvPersist
FROM hazard_listings
WHERE list_name IN ('cancer', 'developmental', 'reproductive', 'bioaccumulative',
                    'env_danger', 'greenhouse_gas', 'ozone_depleting', 'pbt')
  AND CAS_Registry_Number IS NOT NULL AND trim(CAS_Registry_Number, ' ') <> ''
GROUP BY 1
"""

CATEGORY_COUNTS_SQL = """
SELECT CASRN, count(category) AS numCategories FROM (
  SELECT DISTINCT trim(CASRN, ' ') AS CASRN,
         split_part(trim(Description_CPCAT, ' '), ' ', 1) AS category
  FROM chemical_uses
) GROUP BY CASRN
"""

PRODUCT_COUNTS_SQL = """
SELECT trim(CASRN, ' ') AS CASRN, count(ProductName) AS numProducts
FROM product_ingredients GROUP BY 1
"""


def hazard_list_sql(list_name: str) -> str:
    """Reference SQL for one hazard list (the name is a fixed list name)."""
    return f"""
SELECT DISTINCT trim(CAS_Registry_Number, ' ') AS CAS,
       CAST(trim(CAS_Registry_Number, ' ') <> '' AS INTEGER) AS flag
FROM hazard_listings
WHERE list_name = '{list_name}' AND CAS_Registry_Number IS NOT NULL
"""
