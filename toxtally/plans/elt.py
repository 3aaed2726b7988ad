"""Build and serve the chemical toxicity tables.

Two build jobs, as a data team would schedule them:

* :func:`chemical_elt` reads the five raw tables and writes the chemicals,
  chemical-category, products and category-summary serving tables.
* :func:`product_summary_elt` reads the written chemicals and products
  tables and writes the product summary.

The chemicals table is written once and read back for the category
summary, which cuts the lineage and avoids computing the profile twice.
Each write is committed as a whole and readers refuse uncommitted tables,
so a build that stops half way is never served; re-running it rewrites the
same tables from the same inputs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.operators import profile as prof
from toxtally.operators import reports as rep
from toxtally.operators import summaries as summ
from toxtally.sources import serving
from toxtally.sources.raw import RAW_COLUMNS, read_delimited, read_hazard_list_csv, read_raw

# Temp-view names under which ad-hoc SQL sees the serving tables.
SQL_VIEW_NAMES = {
    serving.CHEMICALS: "chemicals",
    serving.CHEMICAL_CATEGORIES: "chemcat",
    serving.PRODUCTS: "products",
    serving.CATEGORIES: "categories",
    serving.PRODUCT_SUMMARY: "productsummary",
}


class RawTables:
    """The five raw inputs of the chemical build.

    Built from a data folder, each table is read on first use only, so a job
    that needs one table plans one scan.
    """

    NAMES = {
        "registry": "chemical_registry",
        "uses": "chemical_uses",
        "products": "product_ingredients",
        "safer": "safer_ingredients",
        "hazards": "hazard_listings",
    }

    def __init__(self, registry=None, uses=None, products=None, safer=None, hazards=None, *, spark=None, data_dir=None):
        self._tables = {"registry": registry, "uses": uses, "products": products, "safer": safer, "hazards": hazards}
        self._spark = spark
        self._data_dir = data_dir

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(spark=spark, data_dir=data_dir)

    @classmethod
    def from_text_files(
        cls,
        spark: SparkSession,
        registry_tsv: str,
        uses_tsv: str,
        products_tsv: str,
        safer_csv: str,
        hazard_csvs: dict[str, str],
    ) -> "RawTables":
        """Raw tables from the delimited source files.

        The registry, use and product files are tab-separated, the lists
        comma-separated; every file has a header and every column is read as
        a string, with blanks kept as empty strings.  ``hazard_csvs`` maps each
        hazard list's name (``cancer``, ``developmental``, ...) to its file.
        """
        hazards = None
        for list_name, path in hazard_csvs.items():
            part = read_hazard_list_csv(spark, path, list_name)
            hazards = part if hazards is None else hazards.unionByName(part)
        if hazards is None:
            hazards = spark.createDataFrame([], "list_name string, CAS_Registry_Number string, Chemical_Name string")
        return cls(
            registry=read_delimited(spark, registry_tsv, RAW_COLUMNS["chemical_registry"], sep="\t"),
            uses=read_delimited(spark, uses_tsv, ("CASRN", "Description_CPCAT"), sep="\t"),
            products=read_delimited(
                spark, products_tsv, ("CASRN", "ProductName", "Manufacturer"), sep="\t"
            ),
            safer=read_delimited(spark, safer_csv, ("CAS", "List_Call"), sep=","),
            hazards=hazards,
        )

    def _get(self, attr: str) -> DataFrame:
        if self._tables[attr] is None:
            self._tables[attr] = read_raw(self._spark, self._data_dir, self.NAMES[attr])
        return self._tables[attr]

    @property
    def registry(self) -> DataFrame:
        return self._get("registry")

    @property
    def uses(self) -> DataFrame:
        return self._get("uses")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def safer(self) -> DataFrame:
        return self._get("safer")

    @property
    def hazards(self) -> DataFrame:
        return self._get("hazards")

    def profile(self) -> DataFrame:
        return prof.chemical_profile(self.registry, self.uses, self.products, self.safer, self.hazards)


def chemical_elt(spark: SparkSession, raw: RawTables, serving_dir: str) -> DataFrame:
    """Write the chemicals, chemical categories, products and categories tables.

    Returns the chemicals serving table as written.
    """
    def path(name: str) -> str:
        return serving.serving_path(serving_dir, name)

    serving.write_table(raw.profile(), path(serving.CHEMICALS))
    serving.write_table(prof.chemical_categories(raw.uses), path(serving.CHEMICAL_CATEGORIES))
    serving.write_table(prof.clean_products(raw.products), path(serving.PRODUCTS))
    chemicals = serving.read_table(spark, path(serving.CHEMICALS))
    chemcat = serving.read_table(spark, path(serving.CHEMICAL_CATEGORIES))
    serving.write_table(summ.category_summary(chemcat, chemicals), path(serving.CATEGORIES))
    return serving.read_table(spark, path(serving.CHEMICALS))


def product_summary_elt(spark: SparkSession, serving_dir: str) -> DataFrame:
    """Write the product summary from the chemicals and products tables."""
    chemicals = serving.read_table(spark, serving.serving_path(serving_dir, serving.CHEMICALS))
    products = serving.read_table(spark, serving.serving_path(serving_dir, serving.PRODUCTS))
    target = serving.serving_path(serving_dir, serving.PRODUCT_SUMMARY)
    serving.write_table(summ.product_summary(products, chemicals), target)
    return serving.read_table(spark, target)


def build_serving_tables(spark: SparkSession, raw: RawTables, serving_dir: str) -> None:
    """Run both build jobs in order."""
    chemical_elt(spark, raw, serving_dir)
    product_summary_elt(spark, serving_dir)


def read_serving_tables(spark: SparkSession, serving_dir: str) -> dict[str, DataFrame]:
    """The five committed serving tables, by serving-table name."""
    return {
        name: serving.read_table(spark, serving.serving_path(serving_dir, name))
        for name in serving.SERVING_TABLES
    }


def register_views(spark: SparkSession, serving_dir: str) -> dict[str, DataFrame]:
    """Register the serving tables as temp views under their SQL names."""
    tables = read_serving_tables(spark, serving_dir)
    for name, df in tables.items():
        df.createOrReplaceTempView(SQL_VIEW_NAMES[name])
    return tables


def adhoc_sql(spark: SparkSession, serving_dir: str, statement: str, args: dict | None = None) -> DataFrame:
    """Run a user SQL statement over the serving tables.

    Values are passed as named parameters (``:name`` in the statement), never
    spliced into the text.
    """
    register_views(spark, serving_dir)
    return spark.sql(statement, args=args or {})


def sample_reports(spark: SparkSession, serving_dir: str, k: int = 10) -> dict[str, DataFrame]:
    """The eight fixed reports over the serving tables, in their usual order."""
    t = read_serving_tables(spark, serving_dir)
    chemicals, categories, products = t[serving.CHEMICALS], t[serving.CATEGORIES], t[serving.PRODUCT_SUMMARY]
    return {
        "top_carcinogens": rep.top_carcinogens(chemicals, k),
        "top_reproductive_toxins": rep.top_reproductive_toxins(chemicals, k),
        "top_toxic_chemicals": rep.top_toxic_chemicals(chemicals, k),
        "top_greenhouse_categories": rep.top_greenhouse_categories(categories, k),
        "top_safe_categories": rep.top_safe_categories(categories, k),
        "top_products_by_chemicals": rep.top_products_by_chemicals(products, k),
        "most_toxic_products": rep.most_toxic_products(products, k),
        "least_toxic_products": rep.least_toxic_products(products, k),
    }


def sample_reports_table(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as one long table: report, rank within it, row as JSON.

    Each report is already cut to ``k`` rows by a top-k, which leaves it in a
    single ordered partition, so consecutive ids number its rows in order.
    """
    out = None
    for name, df in reports.items():
        part = df.select(
            F.lit(name).alias("report"),
            (F.monotonically_increasing_id() + 1).alias("rank"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def show_sample_reports(reports: dict[str, DataFrame], n: int = 10) -> None:
    """Print each report as a console table, in order."""
    for name, df in reports.items():
        print(name)
        df.show(n, truncate=False)


def export_chemicals_csv(spark: SparkSession, serving_dir: str, out_dir: str) -> DataFrame:
    """Export the chemicals table as a CSV folder with a header line.

    Padding is kept (the writer's whitespace trimming is switched off), an
    empty string is written quoted so it reads back distinct from a null,
    and embedded quotes are doubled.  Returns the rows written.
    """
    chemicals = serving.read_table(spark, serving.serving_path(serving_dir, serving.CHEMICALS))
    serving.write_table(
        chemicals,
        out_dir,
        fmt="csv",
        header=True,
        quoteAll=False,
        escape='"',
        emptyValue='""',
        nullValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return chemicals


def read_chemicals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported chemicals CSV back with its types."""
    schema = ", ".join(
        f"{c} {'string' if c in ('CASRN', 'Name') else ('bigint' if c.startswith('num') else 'int')}"
        for c in prof.PROFILE_COLUMNS
    )
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", None)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def publish_serving_tables(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Build all serving tables as one new version under ``root`` and publish it.

    The version's summary (one row per table: name, rows, summed toxicity) is
    written last, and its commit publishes the version: until then readers keep
    the earlier one, also when a build stops half way.  Earlier versions stay
    on disk for readers that still use them.  Returns the summary.
    """
    version = f"{root.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    build_serving_tables(spark, raw, version)
    toxicity = {
        serving.CHEMICALS: "ToxicityScore",
        serving.CATEGORIES: "sumToxicity",
        serving.PRODUCT_SUMMARY: "sumToxicity",
    }
    summary = None
    for name, table in read_serving_tables(spark, version).items():
        total = F.coalesce(F.sum(toxicity[name]), F.lit(0)) if name in toxicity else F.lit(None)
        row = table.agg(F.count("*").alias("num_rows"), total.cast("bigint").alias("sum_toxicity")).select(
            F.lit(SQL_VIEW_NAMES[name]).alias("table_name"), "num_rows", "sum_toxicity"
        )
        summary = row if summary is None else summary.unionByName(row)
    serving.write_table(summary, f"{version}/{serving.PUBLISHED}")
    return serving.read_table(spark, f"{version}/{serving.PUBLISHED}")


def published_dir(spark: SparkSession, root: str) -> str:
    """The serving folder of the latest published version, for reports, searches and ad-hoc SQL."""
    for version in sorted(serving.subfolders(spark, root), reverse=True):
        if serving.is_committed(spark, f"{version}/{serving.PUBLISHED}"):
            return version
    raise serving.IncompleteTableError(f"no published version under {root}")
