"""Serving tables: where they live, how they are written and read back.

A build writes each serving table with Spark's committed ``overwrite``; Spark
drops the ``_SUCCESS`` marker only once every task's output is in place.
Readers insist on that marker, so a build that stopped half way is never
served: re-running the build rewrites the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Names of the serving tables inside a serving folder.
CHEMICALS = "chemicals"
CHEMICAL_CATEGORIES = "chemical_categories"
PRODUCTS = "products"
CATEGORIES = "categories"
PRODUCT_SUMMARY = "productsummary"
# Summary of a version of the serving tables; a version that has it is published.
PUBLISHED = "published"
SERVING_TABLES = (CHEMICALS, CHEMICAL_CATEGORIES, PRODUCTS, CATEGORIES, PRODUCT_SUMMARY)


class IncompleteTableError(RuntimeError):
    """A serving table is missing or its last write never committed."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        found = spark.sparkContext.getCheckpointDir()
        value = found
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every "
            "executor can reach before running jobs that write tables"
        )
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/toxtally/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose last write committed."""
    fs, hpath = _hadoop_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    return bool(fs.exists(marker))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders right under ``path``; none when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [entry.getPath().toString() for entry in fs.listStatus(hpath) if entry.isDirectory()]


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Replace the table at ``path`` with ``df`` in one committed Spark job."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed Parquet table, refusing one whose write never finished."""
    if not is_committed(spark, path):
        raise IncompleteTableError(f"no committed table at {path}; run its build first")
    return spark.read.parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    The table survives lost executors and ends the lineage.  A join with it
    reads it straight from a scan, which lets adaptive execution split a hot
    key; it cannot when an aggregate or another join feeds the join.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def serving_path(serving_dir: str, table: str) -> str:
    return f"{serving_dir.rstrip('/')}/{table}"
