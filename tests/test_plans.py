"""The build jobs, serving tables, CSV export, ad-hoc SQL and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import chem_fixture as fx
from tests.conftest import as_rows, duck_for
from toxtally.operators import profile as prof
from toxtally.plans import elt
from toxtally.plans.elt import RawTables
from toxtally.sources import serving
from toxtally.sources.raw import read_delimited


def test_build_writes_all_tables_and_reruns_identically(spark, sf001, scratch):
    raw = RawTables.read(spark, sf001)
    elt.build_serving_tables(spark, raw, scratch)
    first = {name: as_rows(df.collect()) for name, df in elt.read_serving_tables(spark, scratch).items()}
    assert set(first) == set(serving.SERVING_TABLES)
    elt.build_serving_tables(spark, raw, scratch)
    again = {name: as_rows(df.collect()) for name, df in elt.read_serving_tables(spark, scratch).items()}
    assert again == first
    con = duck_for(sf001)
    assert first[serving.CHEMICALS] == as_rows(con.execute(prof.CHEMICAL_PROFILE_SQL).fetchall())


def test_uncommitted_table_is_refused(spark, scratch):
    os.makedirs(f"{scratch}/{serving.CHEMICALS}")
    with pytest.raises(serving.IncompleteTableError):
        elt.product_summary_elt(spark, scratch)


def test_csv_export_round_trip(spark, scratch):
    # Made-up awkward names: padding, quotes, commas, non-ASCII, empty, null.
    registry = [
        ("C1", "1-1", " padded name "),
        ("C2", "2-2", 'say "hi", ok'),
        ("C3", "3-3", "Ωmega-β"),
        ("C4", "4-4", ""),
        ("C5", "5-5", None),
    ]
    raw = fx.raw_tables(spark, registry=registry)
    elt.chemical_elt(spark, raw, scratch)
    out = f"{scratch}/export"
    written = elt.export_chemicals_csv(spark, scratch, out)
    back = elt.read_chemicals_csv(spark, out)
    assert as_rows(back.collect()) == as_rows(written.collect())
    names = {r.CASRN: r.Name for r in back.collect()}
    assert names["1-1"] == " padded name " and names["4-4"] == "" and names["5-5"] is None
    with open([f"{out}/{f}" for f in sorted(os.listdir(out)) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == ",".join(prof.PROFILE_COLUMNS)
    elt.export_chemicals_csv(spark, scratch, out)
    assert elt.read_chemicals_csv(spark, out).count() == written.count()


def test_delimited_reader_keeps_text(spark, scratch):
    path = f"{scratch}/safe.csv"
    with open(path, "w") as fh:
        fh.write('CAS,Chemical Name,Functional Use,List Call\n')
        fh.write('007-00-7, "padded" ,,Green [Circle]\n')
    df = read_delimited(spark, path, ("CAS", "Chemical_Name", "Functional_Use", "List_Call"))
    row = df.first()
    assert row.CAS == "007-00-7" and row.Functional_Use == "" and row.List_Call == "Green [Circle]"


def test_adhoc_sql_binds_parameters(spark, scratch):
    raw = fx.raw_tables(spark)
    elt.build_serving_tables(spark, raw, scratch)
    q = "SELECT CASRN FROM chemicals WHERE Name = :name ORDER BY CASRN"
    assert [r.CASRN for r in elt.adhoc_sql(spark, scratch, q, {"name": "alpha oxide"}).collect()] == ["1-1"]
    assert elt.adhoc_sql(spark, scratch, q, {"name": "x' OR '1'='1"}).count() == 0
    tables = elt.adhoc_sql(spark, scratch, "SELECT count(*) AS n FROM chemcat JOIN categories USING (category)")
    assert tables.first().n > 0


def test_sample_reports(spark, scratch):
    raw = fx.raw_tables(spark)
    elt.build_serving_tables(spark, raw, scratch)
    reports = elt.sample_reports(spark, scratch)
    assert list(reports) == [
        "top_carcinogens",
        "top_reproductive_toxins",
        "top_toxic_chemicals",
        "top_greenhouse_categories",
        "top_safe_categories",
        "top_products_by_chemicals",
        "most_toxic_products",
        "least_toxic_products",
    ]
    table = elt.sample_reports_table(reports)
    ranks = table.where(F.col("report") == "top_toxic_chemicals").orderBy("rank").collect()
    assert [r.rank for r in ranks] == [1, 2, 3, 4]
    assert '"CASRN":"1-1"' in ranks[0].row


def test_profile_plan_has_no_python_and_prunes_columns(spark, sf001):
    raw = RawTables.read(spark, sf001)
    plan = raw.profile()._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = spark.read.parquet(f"{sf001}/product_ingredients.parquet")
    counted = prof.product_counts(scan.select("CODE", "CASRN", "ProductName"))
    text = counted._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<CASRN:string,ProductName:string>" in text


def _write_delimited(path, header, rows, sep):
    import csv

    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, delimiter=sep, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_profile_from_delimited_source_files(spark, scratch):
    """The hand-made rows, written as the tab- and comma-separated source files."""
    _write_delimited(f"{scratch}/chemicals.txt", ["CODE", "CASRN", "Name"], fx.REGISTRY, "\t")
    _write_delimited(f"{scratch}/cpcat.txt", ["CASRN", "Description_CPCAT", "CODE"], fx.USES, "\t")
    _write_delimited(
        f"{scratch}/products.txt",
        ["CODE", "CASRN", "ChemicalName", "ProductName", "Manufacturer", "Source"],
        fx.PRODUCTS,
        "\t",
    )
    _write_delimited(f"{scratch}/safer.csv", ["CAS", "Chemical Name", "Functional Use", "List Call"], fx.SAFER, ",")
    hazard_files = {}
    for name in ("cancer", "reproductive", "greenhouse_gas", "pbt"):
        rows = [(key, chem) for list_name, key, chem in fx.HAZARDS if list_name == name]
        path = f"{scratch}/{name}.csv"
        _write_delimited(path, ["CAS Registry Number (or EDF Substance ID)", "Chemical Name"], rows, ",")
        hazard_files[name] = path
    raw = RawTables.from_text_files(
        spark,
        f"{scratch}/chemicals.txt",
        f"{scratch}/cpcat.txt",
        f"{scratch}/products.txt",
        f"{scratch}/safer.csv",
        hazard_files,
    )
    got = {
        (r.CASRN, r.Name, r.numCategories, r.numProducts, r.isSafe, r.ToxicityScore, r.isToxic, r.isUnknown)
        for r in raw.profile().collect()
    }
    assert got == fx.EXPECTED_PROFILE


def test_readers_keep_the_published_version_until_the_next_is_whole(spark, scratch, monkeypatch):
    raw = fx.raw_tables(spark)
    with pytest.raises(serving.IncompleteTableError):
        elt.published_dir(spark, scratch)
    summary = as_rows(elt.publish_serving_tables(spark, raw, scratch).collect())
    assert {r[0] for r in summary} == set(elt.SQL_VIEW_NAMES.values())
    first = elt.published_dir(spark, scratch)

    with monkeypatch.context() as patch:

        def stop(*_):
            raise RuntimeError("stopped between the two build jobs")

        patch.setattr(elt, "product_summary_elt", stop)
        with pytest.raises(RuntimeError):
            elt.publish_serving_tables(spark, raw, scratch)
    assert elt.published_dir(spark, scratch) == first
    assert len(elt.sample_reports(spark, first)) == 8

    assert as_rows(elt.publish_serving_tables(spark, raw, scratch).collect()) == summary
    assert elt.published_dir(spark, scratch) != first
