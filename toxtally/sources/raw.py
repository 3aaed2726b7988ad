"""Readers for the raw input tables.

Every raw column the jobs compute on is text, so columns are read as strings
and selected by header name; type inference would turn a key such as ``007``
into ``7`` and a positional schema could silently bind the wrong column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The columns each raw table must provide, by table name.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "chemical_registry": ("CODE", "CASRN", "Name"),
    "chemical_uses": ("CASRN", "Description_CPCAT", "CODE"),
    "product_ingredients": ("CODE", "CASRN", "ChemicalName", "ProductName", "Manufacturer", "Source"),
    "safer_ingredients": ("CAS", "Chemical_Name", "Functional_Use", "List_Call"),
    "hazard_listings": ("list_name", "CAS_Registry_Number", "Chemical_Name"),
    "word_tally": ("word", "count"),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _as_text(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its known columns as strings.

    The schema is declared, not inferred: no footer is read to plan the
    scan, and only the named columns are read from the files.
    """
    if name == "word_tally":
        return spark.read.schema("word string, count bigint").parquet(table_path(data_dir, name))
    columns = RAW_COLUMNS[name]
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...],
    sep: str = ",",
) -> DataFrame:
    """Read a delimited text file with a header, every column as a string.

    Header names may contain spaces (``List Call``); they are matched after
    turning spaces into underscores.  Leading and trailing blanks inside a
    field are kept, doubled quotes are unescaped, and an empty field is read
    as the empty string rather than null, so blank names stay a group of
    their own.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    df = df.toDF(*[c.replace(" ", "_") for c in df.columns])
    return _as_text(df, columns).fillna("", subset=list(columns))


def read_hazard_list_csv(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read one hazard-list CSV as rows of the combined hazard table.

    The key column is the first header starting with ``CAS`` (the files name
    it ``CAS Registry Number (or EDF Substance ID)``); the list's name becomes
    the ``list_name`` column.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    key = next((c for c in df.columns if c.strip().upper().startswith("CAS")), None)
    if key is None:
        raise ValueError(f"{path}: no registry-number column in header {df.columns}")
    name_col = next((c for c in df.columns if c.replace(" ", "_").lower() == "chemical_name"), None)
    return df.select(
        F.lit(list_name).alias("list_name"),
        F.coalesce(F.col(f"`{key}`"), F.lit("")).alias("CAS_Registry_Number"),
        (F.col(f"`{name_col}`") if name_col else F.lit(None).cast("string")).alias("Chemical_Name"),
    )
