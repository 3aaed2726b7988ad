"""Score unlisted chemicals by how likely they are to be toxic.

Chemicals already on a list supply the labels: toxic (on a hazard list) is
1, rated safe and on no hazard list is 0.  Features come only from what is
known about every chemical: character n-grams of the cleaned name, the
chemical's use categories and how widely it is used; list membership is
never a feature.

The model learns from every labelled row.  How good it is, is measured on all
of them too: they are grouped by the last character of the registry number,
and each group is scored by a model that learned from the other groups only.
The area under the ROC curve is taken over all those scores together.

Everything is Spark ML over DataFrames: features are hashed, so no vocabulary
is collected to the driver, and logistic regression trains with distributed
gradient steps.
"""

from __future__ import annotations

import logging
import math
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxtally.sources import serving

log = logging.getLogger(__name__)

# Hashed feature space sizes (powers of two).
NAME_FEATURES = 1 << 13
CATEGORY_FEATURES = 1 << 10
# Labelled rows per training partition.
TRAIN_ROWS_PER_PARTITION = 100_000
# Models trained at the same time.
PARALLEL_FITS = 4


def labelled_features(profiles: DataFrame, chemcat: DataFrame) -> DataFrame:
    """Profiles with their category list, label (or null) and group.

    The group is the last digit of the registry number; keys that end otherwise form one more.
    """
    cats = chemcat.where(F.col("category").isNotNull()).groupBy("CASRN").agg(
        F.collect_set("category").alias("categories")
    )
    label = (
        F.when(F.col("isToxic") == 1, F.lit(1.0))
        .when((F.col("isSafe") == 1) & (F.col("isToxic") == 0), F.lit(0.0))
    )
    last = F.substring("CASRN", -1, 1)
    return (
        profiles.join(cats, "CASRN", "left")
        .select(
            "CASRN",
            "Name",
            "isUnknown",
            label.alias("label"),
            F.when(last.between("0", "9"), last).otherwise("").alias("group"),
            F.concat(F.lit(" "), F.coalesce(F.col("Name"), F.lit("")), F.lit(" ")).alias("padded_name"),
            F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"),
            F.log1p(F.col("numCategories").cast("double")).alias("logCategories"),
            F.log1p(F.col("numProducts").cast("double")).alias("logProducts"),
        )
    )


def feature_steps() -> PipelineModel:
    """Character 3- and 4-grams of the name, hashed categories, use counts; nothing here is learned."""
    chars = RegexTokenizer(inputCol="padded_name", outputCol="chars", pattern=".", gaps=False, toLowercase=False)
    grams3 = NGram(n=3, inputCol="chars", outputCol="grams3")
    grams4 = NGram(n=4, inputCol="chars", outputCol="grams4")
    tf3 = HashingTF(inputCol="grams3", outputCol="tf3", numFeatures=NAME_FEATURES, binary=True)
    tf4 = HashingTF(inputCol="grams4", outputCol="tf4", numFeatures=NAME_FEATURES, binary=True)
    tfc = HashingTF(inputCol="categories", outputCol="tfc", numFeatures=CATEGORY_FEATURES, binary=True)
    assemble = VectorAssembler(
        inputCols=["tf3", "tf4", "tfc", "logCategories", "logProducts"], outputCol="features"
    )
    return PipelineModel([chars, grams3, grams4, tf3, tf4, tfc, assemble])


def _fit(labelled: DataFrame, counts: dict[tuple[str, float], int], without: str | None = None) -> LogisticRegressionModel:
    """A model of all labelled rows but those of one group.

    Rows are weighted so that both labels weigh the same in training: safe
    chemicals are far fewer than toxic ones.
    """
    toxic, safe = (sum(n for (group, y), n in counts.items() if y == label and group != without) for label in (1.0, 0.0))
    weight = F.when(F.col("label") == 1.0, F.lit(1 / max(toxic, 1))).otherwise(F.lit(1 / max(safe, 1)))
    rows = labelled.withColumn("weight", weight * ((toxic + safe) / 2))
    if without is not None:
        rows = rows.where(F.col("group") != without)
    # Each training iteration is a Spark job over every partition, so the
    # labelled rows are packed into partitions of a bounded size: few rows
    # train in one task, many spread over as many tasks as they need.
    partitions = max(1, math.ceil((toxic + safe) / TRAIN_ROWS_PER_PARTITION))
    return LogisticRegression(weightCol="weight", regParam=0.1, maxIter=100, tol=1e-4).fit(rows.coalesce(partitions))


def held_out_scores(labelled: DataFrame, counts: dict[tuple[str, float], int]) -> DataFrame:
    """(group, label, probability) of every labelled row, by a model that did not see its group."""
    groups = sorted({group for group, _ in counts})
    in_session = inheritable_thread_target(labelled.sparkSession)
    with ThreadPool(PARALLEL_FITS) as pool:
        models = pool.map(in_session(lambda group: _fit(labelled, counts, group)), groups)
    scored = [
        model.transform(labelled.where(F.col("group") == group)).select("group", "label", "probability")
        for group, model in zip(groups, models)
    ]
    return reduce(DataFrame.unionByName, scored)


def predict_unknown_toxicity(profiles: DataFrame, chemcat: DataFrame) -> tuple[DataFrame, float | None]:
    """Score the unknown chemicals by a model of all labelled ones.

    Returns the scores (``CASRN``, ``Name``, ``pToxic``) and the area under the
    ROC curve over the held-out scores of all labelled rows.  While toxic or
    safe chemicals are missing there is nothing to tell apart: scores are null
    and so is the area.  The area is null too when one group has all rows.
    """
    # Used for the label counts, training and scoring: compute the profile
    # join once.  Lost blocks are recomputed from the plan.
    data = labelled_features(profiles, chemcat).persist(StorageLevel.MEMORY_AND_DISK)
    ready = feature_steps().transform(data)
    labelled = ready.where(F.col("label").isNotNull()).select("group", "label", "features")
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    counts = {(r["group"], r["label"]): r["n"] for r in labelled.groupBy("group", "label").agg(F.count("*").alias("n")).collect()}
    unknown = ready.where(F.col("isUnknown") == 1)
    auc = None
    if len({label for _, label in counts}) < 2:
        scores = unknown.select("CASRN", "Name", F.lit(None).cast("double").alias("pToxic"))
    else:
        if len({group for group, _ in counts}) > 1:
            evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC")
            auc = evaluator.evaluate(held_out_scores(labelled, counts))
            log.info("area under the ROC curve over all held-out scores: %.4f", auc)
        scored = _fit(labelled, counts).transform(unknown)
        scores = scored.select("CASRN", "Name", vector_to_array("probability").getItem(1).alias("pToxic"))
    scores = serving.stored(scores, "toxicity-scores")
    labelled.unpersist()
    data.unpersist()
    return scores, auc
