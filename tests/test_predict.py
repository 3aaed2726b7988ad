"""Toxicity scores for chemicals on no list."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from toxtally.operators import profile as prof
from toxtally.operators.predict import labelled_features, predict_unknown_toxicity
from toxtally.plans.elt import RawTables


def test_scores_cover_unknown_rows_only(spark, sf001):
    raw = RawTables.read(spark, sf001)
    profile = raw.profile().cache()
    scores, _ = predict_unknown_toxicity(profile, prof.chemical_categories(raw.uses))
    assert scores.columns == ["CASRN", "Name", "pToxic"]
    unknown = profile.where(F.col("isUnknown") == 1).select("CASRN", "Name")
    assert sorted(map(tuple, scores.select("CASRN", "Name").collect()), key=repr) == sorted(
        map(tuple, unknown.collect()), key=repr
    )
    assert scores.where((F.col("pToxic") < 0) | (F.col("pToxic") > 1) | F.col("pToxic").isNull()).count() == 0


def test_labels_and_groups(spark, sf001):
    raw = RawTables.read(spark, sf001)
    data = labelled_features(raw.profile(), prof.chemical_categories(raw.uses))
    rows = data.select("CASRN", "label", "group", "isUnknown").collect()
    assert all(r.group == (r.CASRN[-1:] if r.CASRN[-1:] in "0123456789" else "") for r in rows)
    assert all(r.label is None for r in rows if r.isUnknown == 1)
    assert {r.label for r in rows if r.label is not None} <= {0.0, 1.0}


def _made_up_profiles(spark, n_toxic: int, n_safe: int):
    """Made-up chemicals: most toxic ones have a chlorine name, most safe ones a sugar's."""
    rng = random.Random(7)
    rows = []
    for i in range(n_toxic + n_safe + 20):
        toxic, safe = int(i < n_toxic), int(n_toxic <= i < n_toxic + n_safe)
        stem = "chloro" if (rng.random() < 0.8) == bool(toxic) else "gluco"
        name = f"{stem}{''.join(rng.choices('aeioumnrst', k=6))}"
        rows.append((f"{i}-{rng.randrange(100)}-{i % 10}", name, toxic, safe, int(not toxic and not safe), 1, 2))
    return spark.createDataFrame(
        rows, "CASRN string, Name string, isToxic int, isSafe int, isUnknown int, numCategories long, numProducts long"
    )


def test_every_group_is_scored_by_the_others(spark):
    chemcat = spark.createDataFrame([], "CASRN string, category string")
    scores, auc = predict_unknown_toxicity(_made_up_profiles(spark, 400, 400), chemcat)
    assert auc >= 0.70
    assert scores.count() == 20 and scores.where("pToxic BETWEEN 0 AND 1").count() == 20


def test_no_score_without_both_labels(spark):
    chemcat = spark.createDataFrame([], "CASRN string, category string")
    for n_toxic, n_safe in ((30, 0), (0, 30), (0, 0)):
        scores, auc = predict_unknown_toxicity(_made_up_profiles(spark, n_toxic, n_safe), chemcat)
        assert auc is None
        assert [r.pToxic for r in scores.collect()] == [None] * 20


def test_area_over_all_held_out_scores(spark, data_root):
    raw = RawTables.read(spark, f"{data_root}/sf0.1")
    profile = raw.profile().cache()
    _, auc = predict_unknown_toxicity(profile, prof.chemical_categories(raw.uses))
    labels = profile.agg(F.count_if(F.expr("isToxic = 1")).alias("toxic"), F.count_if(F.expr("isSafe = 1 AND isToxic = 0")).alias("safe")).first()
    assert auc is not None or not min(labels)
    assert min(labels) < 400 or auc >= 0.70
