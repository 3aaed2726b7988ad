"""Searches through the index of name pieces against the full scan."""

from __future__ import annotations

import pytest

from tests.conftest import as_rows
from toxtally.functions.text import contains_pattern
from toxtally.operators import name_search
from toxtally.plans import chemical_jobs, elt
from toxtally.plans.elt import RawTables
from toxtally.sources import serving

NAMES = ["shampoo", "Shampoo", "sham", "sh", "", None, "a%b_c", "a\\bcd", "ÄÖÜß oil", "aaaa", "oil oil oil", "it's 'so'", "shampoo"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("names"))
    rows = [(i, n) for i, n in enumerate([*NAMES, *(f"soap {i}" for i in range(30))])]
    table = spark.createDataFrame(rows, "id int, name string")
    name_search.build_name_index(table, "name", path)
    return path, table


@pytest.mark.parametrize("term", ["shampoo", "sham", "sh", "", "s%poo", "sha_poo", "\\bc", "öÜß", "ÖÜß", "aaa", "soap", "soap 1", "'so'", "nothing", "%", "oil%oil"])
def test_same_rows_as_the_full_scan(spark, index, term):
    path, table = index
    found = name_search.rows_with_name_like(spark, path, "name", term)
    assert found.columns == table.columns
    assert as_rows(found.collect()) == as_rows(table.where(contains_pattern("name", term)).collect())


def test_only_names_with_the_pieces_are_read(spark, index):
    found = name_search.rows_with_name_like(spark, index[0], "name", "shamp")
    assert "PushedFilters: [In(name_hash" in found._jdf.queryExecution().executedPlan().toString() or "EqualTo(name_hash" in (
        found._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_table(spark, scratch):
    name_search.build_name_index(spark.createDataFrame([], "name string"), "name", scratch)
    assert [name_search.rows_with_name_like(spark, scratch, "name", t).count() for t in ("abc", "a")] == [0, 0]


def test_published_products_are_searched_without_raw_tables(spark, sf0001):
    want = chemical_jobs.search_products_job(spark, sf0001).collect()
    assert as_rows(chemical_jobs.search_published_products_job(spark, sf0001).collect(), True) == as_rows(want, True)
    root = chemical_jobs._published_root(spark, sf0001)
    before = elt.published_dir(spark, root)
    elt.publish_serving_tables(spark, RawTables.read(spark, sf0001), root)
    assert elt.published_dir(spark, root) != before  # the next version takes its place
    assert serving.is_committed(spark, f"{before}/{serving.CHEMICALS}")
