"""What products are made of: toxic pairs, equal formulas, replaceable ingredients.

Reports on toxic ingredients first write the few chemicals they look for to a
table.  Spark then knows its size before it reads the ingredient rows: it
broadcasts a small one, so that only rows of those chemicals are shuffled, and
can split a frequent chemical when the table is too large for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.operators.profile import chemical_categories, clean_products
from toxtally.sources import serving

# Toxic ingredients in one block of pairs; two blocks make at most 4096 pairs.
BLOCK = 64


def toxic_ingredient_pairs(products: DataFrame, profiles: DataFrame) -> DataFrame:
    """How many product names hold each pair of toxic chemicals, all pairs that occur.

    Products with the same toxic chemicals are counted together before their
    pairs are made.  The pairs of a product with many of them are made in blocks
    that different tasks work on.
    """
    toxic = serving.stored(profiles.where("isToxic = 1").select("CASRN").distinct(), "toxic-chemicals")
    rows = clean_products(products).where("ProductName != ''").join(toxic, "CASRN")
    mixes = rows.groupBy("ProductName").agg(F.array_sort(F.collect_set("CASRN")).alias("keys"))
    mixes = mixes.where(F.size("keys") > 1).groupBy("keys").agg(F.count("*").alias("n"))

    last = F.floor((F.size("keys") - 1) / BLOCK)
    block = lambda number: F.slice("keys", (F.col(number) * BLOCK + 1).cast("int"), BLOCK)
    blocks = (
        mixes.withColumn("low", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
        .withColumn("high", F.explode(F.sequence(F.col("low"), last)))
        .select(block("low").alias("low"), block("high").alias("high"), "n")
        .repartition("low", "high")
    )
    pairs = blocks.select(F.explode("low").alias("CASRN1"), "high", "n")
    pairs = pairs.select("CASRN1", F.explode("high").alias("CASRN2"), "n").where("CASRN1 < CASRN2")
    return pairs.groupBy("CASRN1", "CASRN2").agg(F.sum("n").alias("numProducts"))


def identical_formulas(products: DataFrame) -> DataFrame:
    """Products (name and maker) that list the same set of chemicals as another one.

    Formulas are compared by a digest of their sorted keys, so only digests are
    shuffled to count them.
    """
    rows = clean_products(products).where("ProductName != '' AND CASRN != ''")
    formulas = rows.groupBy("ProductName", "Manufacturer").agg(F.array_sort(F.collect_set("CASRN")).alias("ingredients"))
    formulas = formulas.withColumn("digest", F.sha2(F.to_json("ingredients"), 256))
    formulas = serving.stored(formulas, "formulas")
    alike = formulas.groupBy("digest").agg((F.count("*") - 1).alias("numAlike")).where("numAlike > 0")
    return formulas.join(alike, "digest").select("ProductName", "Manufacturer", "ingredients", "numAlike")


def product_reformulation_candidates(products: DataFrame, uses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Product names whose every toxic ingredient has a safe chemical of a shared use, most toxicity first.

    A toxic chemical can be replaced when one of its categories also holds a
    chemical that is safe and not toxic, so no list of substitutes is made:
    the categories with such a chemical are enough.
    """
    is_toxic, is_substitute = F.expr("isToxic = 1"), F.expr("isSafe = 1 AND isToxic = 0")
    # Toxicity adds up over the registered names of a key, as in the product summary.
    rated = profiles.where(is_toxic | is_substitute).groupBy("CASRN").agg(
        F.sum(F.when(is_toxic, F.col("ToxicityScore"))).alias("score"),
        F.bool_or(is_toxic).alias("toxic"),
        F.bool_or(is_substitute).alias("substitute"),
    )
    rated = serving.stored(rated, "rated-chemicals")
    toxic = rated.where("toxic")

    categories = chemical_categories(uses).where("category != ''")
    served = categories.join(rated.where("substitute"), "CASRN", "left_semi").select("category").distinct()
    replaceable = categories.join(toxic, "CASRN", "left_semi").join(served, "category", "left_semi").select("CASRN").distinct()
    toxic = toxic.join(replaceable.withColumn("replaceable", F.lit(True)), "CASRN", "left").select(
        "CASRN",
        # Counted in place of the join's key: the count then deals rows out anew, so Spark can split a frequent key.
        F.col("CASRN").alias("chemical"),
        "score",
        F.col("replaceable").isNotNull().alias("replaceable"),
    )
    return (
        clean_products(products)
        .join(serving.stored(toxic, "toxic-chemicals"), "CASRN")
        .groupBy("ProductName")
        .agg(
            F.count_distinct("chemical").alias("numToxicIngredients"),
            F.sum("score").alias("toxicityRemoved"),
            F.bool_and("replaceable").alias("all_replaceable"),
        )
        .where("all_replaceable")
        .drop("all_replaceable")
        .orderBy(F.desc("toxicityRemoved"), F.asc_nulls_first("ProductName"))
    )


# Reference SQL (DuckDB) over the raw tables and a view ``profile``.
_TOXIC_ROWS = """
SELECT DISTINCT lower(ProductName) AS product, trim(CASRN, ' ') AS CASRN FROM product_ingredients
WHERE ProductName <> '' AND trim(CASRN, ' ') IN (SELECT CASRN FROM profile WHERE isToxic = 1)
"""

TOXIC_INGREDIENT_PAIRS_SQL = f"""
SELECT a.CASRN AS CASRN1, b.CASRN AS CASRN2, count(*) AS numProducts
FROM ({_TOXIC_ROWS}) a JOIN ({_TOXIC_ROWS}) b ON a.product = b.product AND a.CASRN < b.CASRN
GROUP BY ALL
"""

IDENTICAL_FORMULAS_SQL = """
SELECT *, count(*) OVER (PARTITION BY ingredients) - 1 AS numAlike
FROM (
  SELECT lower(ProductName) AS ProductName, lower(Manufacturer) AS Manufacturer,
         list_sort(list_distinct(list(trim(CASRN, ' ')))) AS ingredients
  FROM product_ingredients WHERE ProductName <> '' AND trim(CASRN, ' ') <> '' GROUP BY 1, 2
)
QUALIFY numAlike > 0
"""

_CATEGORIES = """
SELECT trim(CASRN, ' ') AS CASRN, split_part(trim(Description_CPCAT, ' '), ' ', 1) AS category
FROM chemical_uses WHERE trim(Description_CPCAT, ' ') <> ''
"""

PRODUCT_REFORMULATION_CANDIDATES_SQL = f"""
SELECT lower(ProductName) AS ProductName, count(DISTINCT p.CASRN) AS numToxicIngredients,
       CAST(sum(ToxicityScore) AS BIGINT) AS toxicityRemoved
FROM product_ingredients i JOIN profile p ON p.CASRN = trim(i.CASRN, ' ') AND p.isToxic = 1
GROUP BY 1
HAVING bool_and(p.CASRN IN (
  SELECT t.CASRN FROM ({_CATEGORIES}) t JOIN ({_CATEGORIES}) s USING (category)
  WHERE s.CASRN IN (SELECT CASRN FROM profile WHERE isSafe = 1 AND isToxic = 0)
))
ORDER BY toxicityRemoved DESC, ProductName ASC NULLS FIRST
"""
