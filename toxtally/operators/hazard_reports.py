"""Reports on where hazards hide: in finer use categories, and behind missing registry numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.functions.text import trim_spaces
from toxtally.operators.profile import clean_products
from toxtally.sources import serving


def category_trend_by_depth(uses: DataFrame, profiles: DataFrame) -> DataFrame:
    """The share of toxic chemicals in every category at every depth, and how it differs from the parent's.

    A descriptor stands for itself and for what comes before each of its spaces,
    so one pass over the distinct descriptors gives the categories of all depths.
    """
    described = uses.select(trim_spaces("CASRN").alias("CASRN"), trim_spaces("Description_CPCAT").alias("text")).distinct()
    words = F.split("text", " ", -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    named = described.select("CASRN", F.posexplode_outer(F.when(F.col("text").isNotNull(), prefixes)))
    named = named.select("CASRN", F.coalesce(F.col("pos") + 1, F.lit(1)).alias("depth"), F.col("col").alias("category"))
    keys = profiles.groupBy("CASRN").agg(F.count("*").alias("rows"), F.sum("isToxic").alias("toxic"))
    trend = (
        named.distinct()
        .join(keys, "CASRN")
        .groupBy("depth", "category")
        .agg(F.sum("rows").alias("numRows"), F.sum("toxic").alias("numToxic"))
        .withColumn("toxicShare", F.col("numToxic") / F.col("numRows"))
    )
    trend = serving.stored(trend, "category-trend")
    parents = trend.select(
        (F.col("depth") + 1).alias("depth"), F.col("category").alias("parent"), F.col("toxicShare").alias("before")
    )
    children = trend.withColumn("parent", F.expr("substring_index(category, ' ', depth - 1)"))
    return children.join(parents, ["depth", "parent"], "left").select(
        *trend.columns, (F.col("toxicShare") - F.col("before")).alias("shareChange")
    )


def hazards_found_by_name(registry: DataFrame, hazards: DataFrame, products: DataFrame) -> DataFrame:
    """Registered chemicals that a hazard list holds by name only, with their product rows.

    Listings whose registry number is missing or unknown are matched by name.  A
    chemical that the same list also holds by number is left out: its profile
    has the hazard already.
    """
    same_name = lambda column: F.lower(trim_spaces(column)).alias("name")
    chemicals = registry.select(trim_spaces("CASRN").alias("CASRN"), same_name("Name")).distinct()
    listings = hazards.select(
        "list_name", trim_spaces("CAS_Registry_Number").alias("CASRN"), same_name("Chemical_Name")
    ).distinct()
    known = chemicals.where("CASRN != ''")
    by_name = listings.join(known.select("CASRN").distinct(), "CASRN", "left_anti").where("name != ''")
    found = by_name.select("list_name", "name").distinct().join(known, "name").select("list_name", "CASRN").distinct()
    found = found.join(listings.select("list_name", "CASRN"), ["list_name", "CASRN"], "left_anti")
    counts = clean_products(products).where("ProductName IS NOT NULL").groupBy("CASRN").agg(F.count("*").alias("n"))
    return found.join(counts, "CASRN", "left").select(
        "list_name", "CASRN", F.coalesce("n", F.lit(0)).cast("bigint").alias("numProducts")
    )


# Reference SQL (DuckDB) over the raw tables and a view ``profile``.
_TREND = """
SELECT depth, category, count(*) AS numRows, CAST(sum(isToxic) AS BIGINT) AS numToxic,
       sum(isToxic) / count(*) AS toxicShare
FROM (
  SELECT DISTINCT CASRN, depth, array_to_string(words[1:depth], ' ') AS category
  FROM (SELECT trim(CASRN, ' ') AS CASRN, string_split(trim(Description_CPCAT, ' '), ' ') AS words FROM chemical_uses),
       LATERAL (SELECT unnest(range(1, coalesce(len(words), 1) + 1)) AS depth)
) JOIN profile USING (CASRN)
GROUP BY ALL
"""

CATEGORY_TREND_BY_DEPTH_SQL = f"""
SELECT c.*, c.toxicShare - p.toxicShare AS shareChange
FROM ({_TREND}) c LEFT JOIN ({_TREND}) p
  ON p.depth = c.depth - 1 AND p.category = array_to_string(string_split(c.category, ' ')[1:c.depth - 1], ' ')
"""

HAZARDS_FOUND_BY_NAME_SQL = """
SELECT DISTINCT h.list_name, trim(r.CASRN, ' ') AS CASRN,
  (SELECT count(ProductName) FROM product_ingredients i WHERE trim(i.CASRN, ' ') = trim(r.CASRN, ' ')) AS numProducts
FROM hazard_listings h JOIN chemical_registry r
  ON lower(trim(h.Chemical_Name, ' ')) = lower(trim(r.Name, ' ')) AND trim(r.Name, ' ') <> '' AND trim(r.CASRN, ' ') <> ''
WHERE (h.CAS_Registry_Number IS NULL OR trim(h.CAS_Registry_Number, ' ') = ''
       OR trim(h.CAS_Registry_Number, ' ') NOT IN (SELECT trim(CASRN, ' ') FROM chemical_registry))
  AND NOT EXISTS (SELECT 1 FROM hazard_listings o
                  WHERE o.list_name = h.list_name AND trim(o.CAS_Registry_Number, ' ') = trim(r.CASRN, ' '))
"""
