"""Reports on formulas, finer categories and hazards listed by name, against SQL and hand-made rows."""

from __future__ import annotations

import pytest

from tests.conftest import as_rows, duck_for
from toxtally.operators import formulas, hazard_reports
from toxtally.operators import profile as prof
from toxtally.plans import chemical_jobs as jobs

REPORTS = {
    jobs.toxic_ingredient_pairs_job: formulas.TOXIC_INGREDIENT_PAIRS_SQL,
    jobs.identical_formulas_job: formulas.IDENTICAL_FORMULAS_SQL,
    jobs.product_reformulation_candidates_job: formulas.PRODUCT_REFORMULATION_CANDIDATES_SQL,
    jobs.category_trend_by_depth_job: hazard_reports.CATEGORY_TREND_BY_DEPTH_SQL,
    jobs.hazards_found_by_name_job: hazard_reports.HAZARDS_FOUND_BY_NAME_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_report_matches_sql(spark, data_root, folder, job):
    con = duck_for(f"{data_root}/{folder}")
    con.execute(f"CREATE TABLE profile AS {prof.CHEMICAL_PROFILE_SQL}")
    ordered = job is jobs.product_reformulation_candidates_job
    found = as_rows(job(spark, f"{data_root}/{folder}").collect(), ordered)
    assert found == as_rows(con.execute(REPORTS[job]).fetchall(), ordered)


def _products(spark, rows):
    return spark.createDataFrame(rows, "CASRN string, ProductName string, Manufacturer string")


def test_pairs_of_a_product_with_many_toxic_ingredients(spark):
    keys = [f"{i:03}" for i in range(150)]
    profiles = spark.createDataFrame([(k, 1) for k in keys] + [("safe", 0)], "CASRN string, isToxic int")
    rows = [(f" {k}", "Big", None) for k in [*keys, keys[0], "safe"]]
    rows += [(k, name, "m") for k in keys[63:66] for name in ("small", "SMALL", "other", "", None)]
    found = {(r.CASRN1, r.CASRN2): r.numProducts for r in formulas.toxic_ingredient_pairs(_products(spark, rows), profiles).collect()}
    assert len(found) == 150 * 149 // 2
    assert {p for p, n in found.items() if n == 3} == {("063", "064"), ("063", "065"), ("064", "065")}
    assert sum(found.values()) == len(found) + 6


def test_formulas_ignore_order_and_repeats(spark):
    rows = [("1", "A", "x"), ("2 ", "a", "X"), ("2", "b", None), ("1", "B", None), ("1", "b", None), ("1", "c", "x"), ("", "c", "x"), (" ", "d", "x")]
    found = formulas.identical_formulas(_products(spark, rows)).collect()
    assert as_rows(found) == as_rows([("a", "x", ["1", "2"], 1), ("b", None, ["1", "2"], 1)])
    assert formulas.identical_formulas(_products(spark, rows[:1])).count() == 0


@pytest.mark.parametrize("job", [jobs.toxic_ingredient_pairs_job, jobs.product_reformulation_candidates_job], ids=lambda job: job.__name__)
def test_only_rows_of_toxic_chemicals_are_shuffled(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    below_join = plan.rpartition("BroadcastHashJoin")[2]
    assert "product" in below_join.lower() and "Exchange hashpartitioning" not in below_join


def test_replaceable_ingredients_of_odd_rows(spark):
    names = "CASRN string, Name string, isSafe int, isToxic int, ToxicityScore int"
    rated = [("t", "a", 0, 1, 2), ("t", None, 0, 1, 2), ("u", "b", 1, 1, 1), ("v", "c", 0, 1, 3), ("s", "d", 1, 0, 0), (None, "e", 0, 1, 1)]
    uses = [("t ", "paint red"), ("s", "paint"), ("u", "paint x"), ("u", ""), ("v", None), ("s", None), ("v", ""), ("s", " "), (None, "paint")]
    rows = [("t", None, "m"), (" t", None, "n"), ("u", "", "m"), ("t", "A", "m"), ("t", "a", "m"), ("u", "a", None), ("s", "a", "m")]
    rows += [("t", "b", "m"), ("v", "b", "m"), ("s", "c", "m"), (None, "d", "m"), ("x", "d", "m")]
    found = formulas.product_reformulation_candidates(
        _products(spark, rows), spark.createDataFrame(uses, "CASRN string, Description_CPCAT string"), spark.createDataFrame(rated, names)
    )
    assert [tuple(r) for r in found.collect()] == [("a", 2, 9), (None, 1, 8), ("", 1, 1)]
