"""Intermediate tables in the cluster's shared folder, and the columns that operators pass on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.sources import serving

# Spark's setting that removes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Rows that go to Python at once, for steps that read long texts: a task holds several copies of a batch.
TEXT_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def saved(df: DataFrame, purpose: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    The table survives lost executors, ends the lineage, and gives the next
    join an input that comes straight from a scan, so that adaptive execution
    can split a hot key.  Files of the shuffles behind it go once it is written.
    ``settings`` hold for the write alone.
    """
    path = f"{serving.new_work_dir(df.sparkSession, purpose)}/table"
    with _settings(df.sparkSession, {SHUFFLE_CLEANUP: "true"} | (settings or {})):
        serving.write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_columns(*used: str) -> Callable:
    """Let an operator return the caller's other columns as they are, whatever their names.

    ``used`` names the columns that the operator reads, or its parameters that
    name them.  It gets the others as one column and needs to pass that on.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        parameters = signature(operator)

        @wraps(operator)
        def run(*args, **options) -> DataFrame:
            call = parameters.bind(*args, **options)
            call.apply_defaults()
            documents = call.arguments["documents"]
            read = {call.arguments.get(name, name) for name in used}
            names = {f"c{i}": c for i, c in enumerate(documents.columns) if c not in read}
            given = F.struct(*(F.col(f"`{c}`").alias(i) for i, c in names.items())) if names else F.lit(0)
            call.arguments["documents"] = documents.select(given.alias("given_columns"), *(f"`{c}`" for c in sorted(read)))
            found = operator(*call.args, **call.kwargs)
            new = [c for c in found.columns if c != "given_columns"]
            kept = [F.col("given_columns")[i].alias(c) for i, c in names.items() if c not in new]
            return found.select(*(f"`{c}`" for c in new if c in read), *kept, *(f"`{c}`" for c in new if c not in read))

        return run

    return decorate
