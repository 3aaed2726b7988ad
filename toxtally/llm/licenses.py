"""License scans by diagonal voting.

Every run of three words in a document is looked up among the runs of the
license templates.  Runs that match a template in order share one offset
(document position minus template position), so they are counted per offset.
Neighbouring offsets are merged, which allows for inserted or missing words,
and propose a stretch of the document.  There its words are aligned with those
of the template, and a span counts when few template words are missing and the
words that tell licenses apart, such as version numbers, are those of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxtally.llm import arrays
from toxtally.llm.tables import keeps_columns, saved

GRAM = 3
# Most words that may be put in, or left out beyond those replaced, between two words of a span.
SHIFT = 4
# Share of a template's words that may be changed or missing; one word always may.
CHANGED = 0.3

# Words that tell one license from another: a span has those of its template and no others.
TELLING = "lesser library affero 0 1 2 3 4"

# Phrases that name a license when they stand word for word.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Opening sentences of public license texts and notices, found with small changes too.
TEMPLATES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ),
    "gpl-2": "licensed under the GNU General Public License, version 2",
    "gpl-3": "licensed under the GNU General Public License, version 3",
    "lgpl": "licensed under the GNU Lesser General Public License",
    "agpl-3": "licensed under the GNU Affero General Public License, version 3",
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation"
    ),
    "apache-2": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"
    ),
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


_SPAN = "first_word bigint, last_word bigint, label string, exact boolean, coverage double"


def _words(text: str) -> np.ndarray:
    return arrays.hash_words(*arrays.utf8(pa.array([text])), arrays.ALNUM)[0]


def _grams(text: str) -> np.ndarray:
    return arrays.grams(_words(text), GRAM)


def aligned_spans(words: list[int], template: list[int], telling: frozenset[int] = frozenset()) -> list[tuple[int, int, int]]:
    """(first, last, n): stretches of ``words`` with ``n`` words of the template in order, nearly all of them.

    Of the ``telling`` words a stretch has the same as the template.
    """
    may_miss = max(1, int(CHANGED * len(template)))
    places: dict[int, list[int]] = {}
    for j, word in enumerate(template):
        places.setdefault(word, []).append(j)
    best: dict[tuple[int, int], tuple[int, int]] = {}  # by last word and place: words aligned, minus the stretch's length
    ends = []
    for i, word in enumerate(words):
        for j in places.get(word, ()):
            n, size = 1, -1
            for back in range(1, min(j, may_miss + 1) + 1):
                for step in range(max(1, back - SHIFT), back + SHIFT + 1):
                    before = best.get((i - step, j - back))
                    if before and (before[0] + 1, before[1] - step) > (n, size):
                        n, size = before[0] + 1, before[1] - step
            best[i, j] = n, size
            if n >= len(template) - may_miss:
                ends.append((-n, -size, i))
    spans = []
    taken = np.zeros(len(words), bool)
    told = telling.intersection(template)
    for n, size, last in sorted(ends):
        if not taken[last + 1 - size : last + 1].any() and telling.intersection(words[last + 1 - size : last + 1]) == told:
            taken[last + 1 - size : last + 1] = True
            spans.append((last + 1 - size, last, -n))
    return spans


def template_table(spark: SparkSession, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """One row per template position: hash, place, template, label, exact, n_grams."""
    rows = []
    for exact, texts in ((True, phrases), (False, templates)):
        for label, text in texts.items():
            hashes = arrays.signed(_grams(text)).tolist()
            rows += [(h, i, f"{label}/{exact}", label, exact, len(hashes)) for i, h in enumerate(hashes)]
    return spark.createDataFrame(
        rows, "hash bigint, place int, template string, label string, exact boolean, n_grams int"
    )


@keeps_columns("text")
def find_licenses(
    documents: DataFrame,
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every document.

    ``licenses`` lists the spans found: label, exact (a phrase word for word),
    first and last word, and the share of the template's words that are there.  A-Z count as
    a-z; null and empty texts have no words and no spans.  Phrases and
    templates need at least three words.  Every row is returned, repeated rows
    too; columns named like the new ones are replaced.
    """
    spark = documents.sparkSession
    table = template_table(spark, phrases, templates)
    known = np.concatenate([_grams(t) for t in (*phrases.values(), *templates.values())])
    vocabulary = np.unique(np.concatenate([_words(t) for t in (TELLING, *templates.values())]))
    coded = {label: (np.searchsorted(vocabulary, _words(t)) + 1).tolist() for label, t in templates.items()}
    telling = frozenset((np.searchsorted(vocabulary, _words(TELLING)) + 1).tolist())
    maybe = np.zeros(1 << 16, bool)  # drops runs that no template has before they leave the task
    maybe[known & np.uint64(0xFFFF)] = True
    kept = [c for c in documents.columns if c not in (text, "row_key", "n_words", "licenses", "runs", "words")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in arrays.slices(batches, text):
            words, firsts = arrays.hash_words(*arrays.utf8(batch.column(text)), arrays.ALNUM)
            hashes = arrays.grams(words, GRAM)
            at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)] & (arrays.room(firsts)[: len(hashes)] >= GRAM))
            at = at[np.isin(hashes[at], known)]
            owner = np.searchsorted(firsts, at, "right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(arrays.signed(hashes[at])), pa.array(at - firsts[owner])], ["hash", "at"]
            )
            codes = [None] * len(batch)  # template words by number, others 0
            for i in np.unique(owner).tolist() if len(vocabulary) else ():
                own = words[firsts[i] : firsts[i + 1]]
                place = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
                codes[i] = np.where(vocabulary[place] == own, place + 1, 0).astype(np.int32).tobytes()
            keys = np.arange(row, row + len(batch))
            row += len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in kept),
                    pa.array(keys),
                    pa.array(np.diff(firsts)),
                    arrays.list_array(np.bincount(owner, minlength=len(batch)), runs),
                    pa.array(codes, pa.binary()),
                ],
                [*kept, "row_key", "n_words", "runs", "words"],
            )

    types = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)
    rows = saved(
        documents.select(*kept, text).mapInArrow(
            read, f"{types}row_key bigint, n_words bigint, runs array<struct<hash:bigint,at:bigint>>, words binary"
        ),
        "license-runs",
    )
    votes = (
        rows.select("row_key", F.explode("runs").alias("r"))
        .select("row_key", F.col("r.at").alias("at"), F.col("r.hash").alias("hash"))
        .join(F.broadcast(table), "hash")  # as large as the templates given
        .groupBy("row_key", "template", "label", "exact", "n_grams", (F.col("at") - F.col("place")).alias("offset"))
        .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    phrase = votes.where(F.col("exact") & (F.col("votes") == F.col("n_grams"))).select(
        "row_key", F.col("first").alias("first_word"), (F.col("last") + GRAM - 1).alias("last_word"), "label", "exact",
        F.lit(1.0).alias("coverage"),
    )

    @F.udf(f"array<struct<{_SPAN}>>")
    def verified(words: bytes, diagonals: list) -> list[tuple]:
        codes, out = np.frombuffer(words, np.int32), []
        stretches: list[list] = []
        for label, offset in sorted(diagonals):
            lo, hi = max(offset - 2 * SHIFT, 0), offset + len(coded[label]) + 2 * SHIFT
            if stretches and stretches[-1][0] == label and lo <= stretches[-1][2]:
                stretches[-1][2] = hi
            else:
                stretches.append([label, lo, hi])
        for label, lo, hi in stretches:
            template = coded[label]
            for first, last, n in aligned_spans(codes[lo:hi].tolist(), template, telling):
                out.append((lo + first, lo + last, label, False, n / len(template)))
        return out

    proposed = votes.where(~F.col("exact")).groupBy("row_key").agg(F.collect_list(F.struct("label", "offset")).alias("diagonals"))
    notices = (
        rows.select("row_key", "words").join(proposed, "row_key").select("row_key", F.explode(verified("words", "diagonals")).alias("s"))
    )
    found = (
        phrase.unionByName(notices.select("row_key", "s.*"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word", "label", "exact", "coverage"))).alias("licenses"))
    )
    none = F.array().cast(found.schema["licenses"].dataType)
    return (
        rows.drop("runs", "words")
        .join(found, "row_key", "left")
        .drop("row_key")
        .withColumn("licenses", F.coalesce("licenses", none))
    )
