"""Chemical workload jobs, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Jobs
that only read compute straight from the raw tables in one plan, so Spark
prunes every column and row it does not need.  Jobs that write tables put
them under the shared folder named by ``spark.checkpoint.dir`` and return what
they wrote, read back.  Jobs that serve publish a new version of the serving
tables for their data folder and answer from it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.operators import audit, formulas, hazard_reports, name_search
from toxtally.operators import profile as prof
from toxtally.operators import reports as rep
from toxtally.operators import summaries as summ
from toxtally.operators.predict import predict_unknown_toxicity
from toxtally.plans import elt
from toxtally.plans.elt import RawTables
from toxtally.sources import serving

# Default search terms for the command-line style searches.
DEFAULT_CHEMICAL_TERM = "chloro"
DEFAULT_CATEGORY_TERM = "personal"
DEFAULT_PRODUCT_TERM = "shampoo"
# Sample statement for the ad-hoc SQL job: the most toxic chemicals in a
# category given as a bound parameter.
DEFAULT_ADHOC_STATEMENT = (
    "SELECT c.category, ch.CASRN, ch.Name, ch.ToxicityScore "
    "FROM chemcat c JOIN chemicals ch ON ch.CASRN = c.CASRN "
    "WHERE c.category = :category ORDER BY ch.ToxicityScore DESC, ch.CASRN, ch.Name"
)
DEFAULT_ADHOC_ARGS = {"category": "personal_care"}


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables.read(spark, data_dir)


def _chemcat(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.chemical_categories(_raw(spark, data_dir).uses)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.clean_products(_raw(spark, data_dir).products)


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).profile()


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return summ.category_summary(prof.chemical_categories(raw.uses), raw.profile())


def _productsummary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return summ.product_summary(prof.clean_products(raw.products), raw.profile())


def _published_root(spark: SparkSession, data_dir: str) -> str:
    """Where the versions of a data folder's serving tables are published."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{serving.shared_dir(spark)}/toxtally/published-{name}"


def _published_dir(spark: SparkSession, data_dir: str) -> str:
    """Publish the serving tables of a data folder and return the version to read."""
    root = _published_root(spark, data_dir)
    elt.publish_serving_tables(spark, _raw(spark, data_dir), root)
    return elt.published_dir(spark, root)


# Building blocks -----------------------------------------------------------


def clean_chemicals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.clean_chemicals(_raw(spark, data_dir).registry)


def chemical_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (key, broad category) rows, written as a serving table."""
    target = serving.serving_path(serving.new_work_dir(spark, "serving"), serving.CHEMICAL_CATEGORIES)
    serving.write_table(_chemcat(spark, data_dir), target)
    return serving.read_table(spark, target)


def clean_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product row cleaned, written as the products serving table."""
    target = serving.serving_path(serving.new_work_dir(spark, "serving"), serving.PRODUCTS)
    serving.write_table(_products(spark, data_dir), target)
    return serving.read_table(spark, target)


def safe_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.safe_list(_raw(spark, data_dir).safer)


def hazard_list_job(spark: SparkSession, data_dir: str, list_name: str = "cancer") -> DataFrame:
    return prof.hazard_list(_raw(spark, data_dir).hazards, list_name)


def hazard_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.hazard_flags(_raw(spark, data_dir).hazards)


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.category_counts(_raw(spark, data_dir).uses)


def product_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.product_counts(_raw(spark, data_dir).products)


def category_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return summ.category_members(prof.chemical_categories(raw.uses), raw.profile())


def product_ingredient_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return summ.product_ingredient_profiles(prof.clean_products(raw.products), raw.profile())


# Build jobs ------------------------------------------------------------------


def chemical_elt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build job: write four serving tables, return the chemicals table."""
    return elt.chemical_elt(spark, _raw(spark, data_dir), serving.new_work_dir(spark, "serving"))


def category_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categories serving table as the first build job writes it."""
    serving_dir = serving.new_work_dir(spark, "serving")
    elt.chemical_elt(spark, _raw(spark, data_dir), serving_dir)
    return serving.read_table(spark, serving.serving_path(serving_dir, serving.CATEGORIES))


def product_summary_elt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both build jobs in order; returns the product summary table."""
    serving_dir = serving.new_work_dir(spark, "serving")
    elt.chemical_elt(spark, _raw(spark, data_dir), serving_dir)
    return elt.product_summary_elt(spark, serving_dir)


def category_summary_at_depth_job(spark: SparkSession, data_dir: str, depth: int = 2) -> DataFrame:
    raw = _raw(spark, data_dir)
    return summ.category_summary_at_depth(raw.uses, raw.profile(), depth)


def manufacturer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return summ.manufacturer_summary(prof.clean_products(raw.products), raw.profile())


def export_serving_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, then export the chemicals table as CSV; returns the rows written."""
    serving_dir = _published_dir(spark, data_dir)
    return elt.export_chemicals_csv(spark, serving_dir, f"{serving_dir}/export/chemicals_csv")


def adhoc_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, then run a sample parameterised statement over the five views."""
    serving_dir = _published_dir(spark, data_dir)
    return elt.adhoc_sql(spark, serving_dir, DEFAULT_ADHOC_STATEMENT, DEFAULT_ADHOC_ARGS)


def sample_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, then run the eight fixed reports over that version; one long table of all rows."""
    serving_dir = _published_dir(spark, data_dir)
    return elt.sample_reports_table(elt.sample_reports(spark, serving_dir))


def publish_serving_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all serving tables as one version; returns its summary."""
    return elt.publish_serving_tables(spark, _raw(spark, data_dir), _published_root(spark, data_dir))


def search_published_products_job(spark: SparkSession, data_dir: str, term: str = DEFAULT_PRODUCT_TERM) -> DataFrame:
    """Publish with an index of product names, then search that version by a term."""
    version = _published_dir(spark, data_dir)
    products = serving.read_table(spark, serving.serving_path(version, serving.PRODUCT_SUMMARY))
    index = f"{version}/product_names"
    name_search.build_name_index(products, "ProductName", index)
    return rep.search_products(name_search.rows_with_name_like(spark, index, "ProductName", term), term)


# Reports and searches ---------------------------------------------------------


def top_carcinogens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_carcinogens(_profile(spark, data_dir))


def top_reproductive_toxins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_reproductive_toxins(_profile(spark, data_dir))


def top_toxic_chemicals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_toxic_chemicals(_profile(spark, data_dir))


def top_greenhouse_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_greenhouse_categories(_categories(spark, data_dir))


def top_safe_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_safe_categories(_categories(spark, data_dir))


def top_products_by_chemicals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_products_by_chemicals(_productsummary(spark, data_dir))


def most_toxic_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.most_toxic_products(_productsummary(spark, data_dir))


def least_toxic_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.least_toxic_products(_productsummary(spark, data_dir))


def search_chemicals_job(spark: SparkSession, data_dir: str, term: str = DEFAULT_CHEMICAL_TERM) -> DataFrame:
    return rep.search_chemicals(_profile(spark, data_dir), term)


def search_categories_job(spark: SparkSession, data_dir: str, term: str = DEFAULT_CATEGORY_TERM) -> DataFrame:
    return rep.search_categories(_categories(spark, data_dir), term)


def search_products_job(spark: SparkSession, data_dir: str, term: str = DEFAULT_PRODUCT_TERM) -> DataFrame:
    return rep.search_products(_productsummary(spark, data_dir), term)


def hazard_list_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.hazard_list_overlap(_profile(spark, data_dir))


def top_toxic_manufacturers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return rep.top_toxic_manufacturers(summ.manufacturer_summary(prof.clean_products(raw.products), raw.profile()))


def category_toxic_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.category_toxic_share(_categories(spark, data_dir))


def toxicity_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.toxicity_overview(_profile(spark, data_dir))


def chemicals_without_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.chemicals_without_products(_profile(spark, data_dir))


def safe_and_toxic_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.safe_and_toxic_conflicts(_profile(spark, data_dir))


def untested_high_exposure_chemicals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.untested_high_exposure_chemicals(_profile(spark, data_dir))


def products_with_chemical_job(spark: SparkSession, data_dir: str, casrn: str | None = None) -> DataFrame:
    """Products listing a registry number; by default the most widely used one.

    The raw key column is first filtered with ``contains``, which reaches the
    Parquet scan (a padded key still contains the bare one), so row groups
    whose dictionary lacks the key can be skipped; the exact trimmed match
    follows.
    """
    raw_products = _raw(spark, data_dir).products
    if casrn is None:
        casrn = audit.most_listed_key(prof.clean_products(raw_products))
    key = casrn.strip(" ")
    narrowed = prof.clean_products(raw_products.where(F.col("CASRN").contains(key)))
    return rep.products_with_chemical(narrowed, key)


# Data quality ----------------------------------------------------------------


def cas_number_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem keys of all five raw tables; quarantined rows written aside."""
    raw = _raw(spark, data_dir)
    quarantine_dir = serving.new_work_dir(spark, "quarantine")
    return audit.cas_number_audit(spark, raw, quarantine_dir)


def chemical_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.chemical_name_conflicts(_raw(spark, data_dir).registry)


def orphan_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.orphan_references(_raw(spark, data_dir))


def hazard_list_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audit.hazard_list_coverage(raw.hazards, raw.registry)


def approx_distinct_products_per_chemical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return audit.approx_distinct_products_per_chemical(raw.registry, raw.products)


def predict_unknown_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    scores, auc = predict_unknown_toxicity(raw.profile(), prof.chemical_categories(raw.uses))
    quality = spark.createDataFrame([(auc,)], "holdout_roc_auc double")
    serving.write_table(quality, f"{serving.new_work_dir(spark, 'toxicity-model')}/quality")
    return scores


# Formulas and hidden hazards --------------------------------------------------


def toxic_ingredient_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return formulas.toxic_ingredient_pairs(raw.products, raw.profile())


def identical_formulas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return formulas.identical_formulas(_raw(spark, data_dir).products)


def product_reformulation_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return formulas.product_reformulation_candidates(raw.products, raw.uses, raw.profile())


def category_trend_by_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return hazard_reports.category_trend_by_depth(raw.uses, raw.profile())


def hazards_found_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return hazard_reports.hazards_found_by_name(raw.registry, raw.hazards, raw.products)
