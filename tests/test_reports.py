"""Ranked reports and searches: rows, order, tie-breaks and term handling."""

from __future__ import annotations

import pytest

from tests import chem_fixture as fx
from tests.conftest import as_rows, duck_for
from toxtally.operators import profile as prof
from toxtally.operators import reports as rep
from toxtally.operators import summaries as summ
from toxtally.plans.elt import RawTables

REPORTS = [
    ("profile", rep.top_carcinogens, rep.TOP_CARCINOGENS_SQL),
    ("profile", rep.top_reproductive_toxins, rep.TOP_REPRODUCTIVE_TOXINS_SQL),
    ("profile", rep.top_toxic_chemicals, rep.TOP_TOXIC_CHEMICALS_SQL),
    ("profile", rep.untested_high_exposure_chemicals, rep.UNTESTED_HIGH_EXPOSURE_SQL),
    ("categories", rep.top_greenhouse_categories, rep.TOP_GREENHOUSE_CATEGORIES_SQL),
    ("categories", rep.top_safe_categories, rep.TOP_SAFE_CATEGORIES_SQL),
    ("productsummary", rep.top_products_by_chemicals, rep.TOP_PRODUCTS_BY_CHEMICALS_SQL),
    ("productsummary", rep.most_toxic_products, rep.MOST_TOXIC_PRODUCTS_SQL),
    ("productsummary", rep.least_toxic_products, rep.LEAST_TOXIC_PRODUCTS_SQL),
]


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables(spark, request):
    data_dir = request.getfixturevalue(request.param)
    raw = RawTables.read(spark, data_dir)
    profile = raw.profile().cache()
    con = duck_for(data_dir)
    con.execute(f"CREATE TABLE profile AS {prof.CHEMICAL_PROFILE_SQL}")
    con.execute(
        "CREATE TABLE categories AS " + summ.summary_sql(summ.category_rows_sql(1), "category")
    )
    con.execute("CREATE TABLE productsummary AS " + summ.summary_sql(summ.PRODUCT_ROWS_SQL, "ProductName"))
    frames = {
        "profile": profile,
        "categories": summ.category_summary(prof.chemical_categories(raw.uses), profile).cache(),
        "productsummary": summ.product_summary(prof.clean_products(raw.products), profile).cache(),
    }
    return frames, con


@pytest.mark.parametrize("source,fn,sql", REPORTS, ids=[r[1].__name__ for r in REPORTS])
def test_report_rows_and_order(tables, source, fn, sql):
    frames, con = tables
    got = fn(frames[source])
    assert as_rows(got.collect(), ordered=True) == as_rows(con.execute(sql).fetchall(), ordered=True)


def test_overview_and_lists(tables):
    frames, con = tables
    p = frames["profile"]
    for df, sql in [
        (rep.toxicity_overview(p), rep.TOXICITY_OVERVIEW_SQL),
        (rep.chemicals_without_products(p), rep.CHEMICALS_WITHOUT_PRODUCTS_SQL),
        (rep.safe_and_toxic_conflicts(p), rep.SAFE_AND_TOXIC_CONFLICTS_SQL),
    ]:
        assert as_rows(df.collect()) == as_rows(con.execute(sql).fetchall())
    o = rep.toxicity_overview(p).first()
    assert o.numToxic + o.numSafe - o.numSafeAndToxic + o.numUnknown == o.numChemicals


# Terms with wildcards, a backslash, quotes and capitals; made up for the test.
TERMS = ["oxy", "o_y", "%", "", "ox%de", "a\\b", "it's", 'say "hi"', "OXY", "zzz-not-there", "_"]


@pytest.mark.parametrize("term", TERMS)
def test_searches_match_bound_parameter_sql(tables, term):
    frames, con = tables
    cases = [
        (rep.search_chemicals(frames["profile"], term),
         rep.search_sql("profile", "Name", "ToxicityScore DESC, numProducts DESC, CASRN ASC NULLS FIRST, "
                        "Name ASC NULLS FIRST")),
        (rep.search_categories(frames["categories"], term),
         rep.search_sql("categories", "category", "sumToxicity DESC, category ASC NULLS FIRST")),
        (rep.search_products(frames["productsummary"], term),
         rep.search_sql("productsummary", "ProductName", "sumToxicity DESC, ProductName ASC NULLS FIRST")),
    ]
    for df, sql in cases:
        want = con.execute(sql, {"term": term.replace("\\", "\\\\")}).fetchall()
        assert as_rows(df.collect(), ordered=True) == as_rows(want, ordered=True)


def test_search_semantics_on_hand_made_rows(spark):
    profile = fx.raw_tables(spark).profile()

    def keys(term):
        return [r.CASRN for r in rep.search_chemicals(profile, term).collect()]

    assert keys("oxide") == ["1-1", "3-3"]
    assert keys("ox_de") == ["1-1", "3-3"]
    assert keys("Oxide") == []
    assert keys("o'x") == []


def test_top_safe_categories_needs_no_toxic(spark):
    raw = fx.raw_tables(spark)
    cats = summ.category_summary(prof.chemical_categories(raw.uses), raw.profile())
    assert [r.category for r in rep.top_safe_categories(cats).collect()] == ["food"]


def test_top_k_plan_is_take_ordered(tables):
    frames, _ = tables
    plan = rep.most_toxic_products(frames["productsummary"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_hazard_list_overlap(tables, spark):
    frames, con = tables
    got = rep.hazard_list_overlap(frames["profile"])
    assert as_rows(got.collect()) == as_rows(con.execute(rep.HAZARD_LIST_OVERLAP_SQL).fetchall())
    hand = {(r.list_a, r.list_b): r.numChemicals for r in rep.hazard_list_overlap(fx.raw_tables(spark).profile()).collect()}
    assert hand[("cancer", "reproductive")] == 1 and hand[("cancer", "cancer")] == 1
    assert hand[("greenhouse_gas", "greenhouse_gas")] == 1 and hand[("cancer", "greenhouse_gas")] == 0
    assert len(hand) == 36


def test_category_toxic_share(tables):
    frames, con = tables
    share = rep.category_toxic_share(frames["categories"])
    assert as_rows(share.collect(), ordered=True) == as_rows(
        con.execute(rep.CATEGORY_TOXIC_SHARE_SQL).fetchall(), ordered=True
    )


def test_top_toxic_manufacturers(spark, sf001):
    raw = RawTables.read(spark, sf001)
    mans = summ.manufacturer_summary(prof.clean_products(raw.products), raw.profile())
    con = duck_for(sf001)
    con.execute(f"CREATE TABLE profile AS {prof.CHEMICAL_PROFILE_SQL}")
    con.execute("CREATE TABLE manufacturers AS " + summ.summary_sql(summ.PRODUCT_ROWS_SQL, "Manufacturer"))
    got = rep.top_toxic_manufacturers(mans)
    want = con.execute(rep.TOP_TOXIC_MANUFACTURERS_SQL).fetchall()
    assert as_rows(got.collect(), ordered=True) == as_rows(want, ordered=True)
