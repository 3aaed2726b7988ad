"""The chemical profile, its building blocks and the summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import chem_fixture as fx
from tests.conftest import as_rows, duck_for
from toxtally.operators import profile as prof
from toxtally.operators import summaries as summ
from toxtally.plans.elt import RawTables


def _profile_summary(df):
    return {
        (r.CASRN, r.Name, r.numCategories, r.numProducts, r.isSafe, r.ToxicityScore, r.isToxic, r.isUnknown)
        for r in df.collect()
    }


def _measures(df, key):
    return {
        (r[key], r.numChemicals, r.numToxic, r.numSafe, r.numUnknown, r.sumToxicity) for r in df.collect()
    }


def test_profile_on_hand_made_rows(spark):
    raw = fx.raw_tables(spark)
    profile = raw.profile()
    assert tuple(profile.columns) == prof.PROFILE_COLUMNS
    assert _profile_summary(profile) == fx.EXPECTED_PROFILE
    one = profile.where(F.col("CASRN") == "1-1").first()
    assert (one.isCancer, one.isrepToxin, one.isEnvGrnGas) == (1, 1, 0)


def test_profile_types(spark):
    types = dict(fx.raw_tables(spark).profile().dtypes)
    assert types["numCategories"] == "bigint" and types["numProducts"] == "bigint"
    assert all(types[c] == "int" for c in prof.PROFILE_COLUMNS[4:])


def test_summaries_on_hand_made_rows(spark):
    raw = fx.raw_tables(spark)
    profile = raw.profile()
    cats = summ.category_summary(prof.chemical_categories(raw.uses), profile)
    assert tuple(cats.columns) == ("category", *summ.MEASURE_NAMES)
    assert _measures(cats, "category") == fx.EXPECTED_CATEGORIES
    prods = summ.product_summary(prof.clean_products(raw.products), profile)
    assert _measures(prods, "ProductName") == fx.EXPECTED_PRODUCTS


def test_repeated_rows_change_only_product_counts(spark):
    """Repeating any input row changes nothing but numProducts."""
    base = _profile_summary(fx.raw_tables(spark).profile())
    doubled = fx.raw_tables(
        spark,
        products=fx.PRODUCTS + fx.PRODUCTS[:1],
        hazards=fx.HAZARDS + fx.HAZARDS,
        registry=fx.REGISTRY + fx.REGISTRY,
    )
    after = _profile_summary(doubled.profile())
    bumped = {r if r[0] != "1-1" else (*r[:3], r[3] - 1, *r[4:]) for r in after}
    assert bumped == base


def test_list_parsing(spark):
    raw = fx.raw_tables(spark)
    assert {tuple(r) for r in prof.safe_list(raw.safer).collect()} == {("2-2", 1), ("3-3", 1)}
    cancer = {tuple(r) for r in prof.hazard_list(raw.hazards, "cancer").collect()}
    assert cancer == {("1-1", 1), ("", 0)}
    assert prof.hazard_list(raw.hazards, "no_such_list").count() == 0
    flags = {r.CAS: r for r in prof.hazard_flags(raw.hazards).collect()}
    assert set(flags) == {"1-1", "3-3"}
    assert flags["3-3"].isEnvGrnGas == 1 and flags["3-3"].isCancer == 0


def test_category_depth(spark):
    uses = spark.createDataFrame(
        [("1", " a b c "), ("1", "\ta b"), ("2", ""), ("3", None), ("4", "x")], "CASRN string, Description_CPCAT string"
    )
    got = {tuple(r) for r in prof.chemical_categories(uses, 2).collect()}
    assert got == {("1", "a b"), ("1", "\ta b"), ("2", ""), ("3", None), ("4", "x")}
    with pytest.raises(ValueError):
        prof.chemical_categories(uses, 0)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_building_blocks_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = RawTables.read(spark, data_dir)
    con = duck_for(data_dir)
    cases = [
        (raw.profile(), prof.CHEMICAL_PROFILE_SQL),
        (prof.clean_chemicals(raw.registry), prof.CLEAN_CHEMICALS_SQL),
        (prof.chemical_categories(raw.uses), prof.CHEMICAL_CATEGORIES_SQL),
        (prof.clean_products(raw.products), prof.CLEAN_PRODUCTS_SQL),
        (prof.safe_list(raw.safer), prof.SAFE_LIST_SQL),
        (prof.hazard_flags(raw.hazards), prof.HAZARD_FLAGS_SQL),
        (prof.hazard_list(raw.hazards, "pbt"), prof.hazard_list_sql("pbt")),
        (prof.category_counts(raw.uses), prof.CATEGORY_COUNTS_SQL),
        (prof.product_counts(raw.products), prof.PRODUCT_COUNTS_SQL),
    ]
    for df, sql in cases:
        assert as_rows(df.collect()) == as_rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_summaries_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = RawTables.read(spark, data_dir)
    con = duck_for(data_dir)
    con.execute(f"CREATE TABLE profile AS {prof.CHEMICAL_PROFILE_SQL}")
    profile = raw.profile()
    chemcat = prof.chemical_categories(raw.uses)
    products = prof.clean_products(raw.products)
    cases = [
        (summ.category_summary(chemcat, profile), summ.summary_sql(summ.category_rows_sql(1), "category")),
        (summ.product_summary(products, profile), summ.summary_sql(summ.PRODUCT_ROWS_SQL, "ProductName")),
        (summ.manufacturer_summary(products, profile), summ.summary_sql(summ.PRODUCT_ROWS_SQL, "Manufacturer")),
        (
            summ.category_summary_at_depth(raw.uses, profile, 3),
            summ.summary_sql(summ.category_rows_sql(3), "category"),
        ),
        (summ.category_members(chemcat, profile), summ.CATEGORY_MEMBERS_SQL),
        (summ.product_ingredient_profiles(products, profile), summ.PRODUCT_INGREDIENT_PROFILES_SQL),
    ]
    for df, sql in cases:
        assert as_rows(df.collect()) == as_rows(con.execute(sql).fetchall())


def test_summary_laws(spark, sf001):
    raw = RawTables.read(spark, sf001)
    profile = raw.profile()
    cats = summ.category_summary(prof.chemical_categories(raw.uses), profile)
    hazard_measures = [m for _, _, m in prof.HAZARD_LISTS]
    bad = cats.where(
        (F.col("sumToxicity") != sum((F.col(m) for m in hazard_measures[1:]), F.col(hazard_measures[0])))
        | (F.col("numToxic") + F.col("numSafe") + F.col("numUnknown") < F.col("numChemicals"))
    )
    assert bad.count() == 0
    depth1 = summ.category_summary_at_depth(raw.uses, profile, 1)
    assert as_rows(depth1.collect()) == as_rows(cats.collect())


def test_hot_chemical_key_matches_brute_force(spark):
    """One made-up chemical is a third of all product rows."""
    registry = [("C", f"{i}-00-0", f"chem {i}") for i in range(60)] + [("C", "0-00-0", "chem zero alias")]
    uses = [(f"{i}-00-0", f"use{i % 5} detail", "U") for i in range(60)]
    products = [("P", "0-00-0", "x", f"product {i % 97}", f"maker {i % 7}", "label") for i in range(3000)]
    products += [("P", f"{1 + i % 59}-00-0", "x", f"product {i % 89}", None, "label") for i in range(6000)]
    safer = [(f"{i}-00-0", "n", "f", "Green [Circle]") for i in range(0, 60, 4)]
    hazards = [("cancer", f"{i}-00-0", "n") for i in range(0, 60, 3)] + [("pbt", "0-00-0", "n")]
    raw = RawTables(
        registry=spark.createDataFrame(registry, "CODE string, CASRN string, Name string"),
        uses=spark.createDataFrame(uses, "CASRN string, Description_CPCAT string, CODE string"),
        products=spark.createDataFrame(
            products,
            "CODE string, CASRN string, ChemicalName string, ProductName string, Manufacturer string, Source string",
        ).repartition(8),
        safer=spark.createDataFrame(safer, "CAS string, Chemical_Name string, Functional_Use string, List_Call string"),
        hazards=spark.createDataFrame(hazards, "list_name string, CAS_Registry_Number string, Chemical_Name string"),
    )
    profile = raw.profile()
    products_clean = prof.clean_products(raw.products)
    got = summ.product_summary(products_clean, profile)
    joined = products_clean.join(profile, "CASRN")
    brute = joined.groupBy("ProductName").agg(
        F.count("Name").alias("numChemicals"),
        F.sum("ToxicityScore").cast("bigint").alias("sumToxicity"),
        F.sum("isSafe").cast("bigint").alias("numSafe"),
    )
    assert as_rows(got.select("ProductName", "numChemicals", "sumToxicity", "numSafe").collect()) == as_rows(
        brute.collect()
    )
    zero = {r.Name: r.numProducts for r in profile.where(F.col("CASRN") == "0-00-0").collect()}
    assert zero == {"chem 0": 3000, "chem zero alias": 3000}
