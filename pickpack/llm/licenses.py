"""License phrases and notices in documents, found by diagonal voting.

Every run of k words in a document is compared with the runs of all template
texts. A match at document word ``i`` and template word ``j`` votes for the
diagonal ``i - j``, which is where the template would begin. A phrase stands in
the document where one diagonal gets the votes of all its runs. A longer notice
may have words added or left out, which shifts the rest to a neighbouring
diagonal; such diagonals are merged, and the span is kept if enough of the
notice's runs are in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpack.llm.word_arrays import ALPHANUMERIC, find_words, rolling, slices, whole_runs


@dataclass(frozen=True)
class Template:
    """A text that stands for a license; ``exact`` ones must stand word for word."""

    label: str
    text: str
    exact: bool = False

    @property
    def run(self) -> int:
        """Words of the runs that vote."""
        return 2 if self.exact else 4


PHRASES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)

#: Opening words of common license notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files the software to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
                       "license at http www apache org licenses license 2 0"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
)

#: Words that may be added or left out between two parts of a notice.
MERGE_GAP = 3
#: Share of a notice's runs that its span must hold.
LEAST_COVER = 0.6

VOTERS = "row long, doc_id long, n_words long, hits array<struct<word:long,run_hash:long,run_text:string>>"
HIT = pa.list_(pa.struct([("word", pa.int64()), ("run_hash", pa.int64()), ("run_text", pa.string())]))


def template_runs(templates: tuple[Template, ...]) -> list[tuple]:
    """One row per run of each template: template, label, exact, runs in all, position, hash, text."""
    rows = []
    for number, t in enumerate(templates):
        for _, _, data, offsets in slices(pa.array([t.text])):
            words = find_words(data, offsets, ALPHANUMERIC)
            hashes = rolling(words.hash, t.run).view(np.int64).tolist()
            if not hashes:
                raise ValueError(f"a template needs {t.run} words: {t.text!r}")
            rows += [(number, t.label, t.exact, t.run, len(hashes), j, h, words.text(j, j + t.run))
                     for j, h in enumerate(hashes)]
    return rows


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Spans of ``templates`` in ``docs`` (doc_id, text; other columns ignored).

    Returns one row per span: row (a number for the input row), doc_id,
    n_words, label, exact, start and end (words, from 0, end exclusive), cover (share
    of the template's runs found). A document without any span, also one
    whose text is NULL or empty, has one row with NULL in the span's columns.
    """
    spark = docs.sparkSession
    runs = template_runs(templates)
    sizes = sorted({r[3] for r in runs})
    wanted = {k: np.unique(np.array([r[6] for r in runs if r[3] == k], np.int64).view(np.uint64)) for k in sizes}
    # Runs that no template has are left in the task; this table of hash prefixes finds most at once.
    prefixes = {k: np.isin(np.arange(1 << 16), wanted[k] >> np.uint64(48)) for k in sizes}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            counts, hits = [], []
            for begin, to, data, offsets in slices(batch["text"]):
                words = find_words(data, offsets, ALPHANUMERIC)
                counts += np.diff(words.first).tolist()
                found: list[list] = [[] for _ in range(begin, to)]
                for k in sizes:
                    hashes, at = rolling(words.hash, k), whole_runs(words, k)
                    at = at[prefixes[k][hashes[at] >> np.uint64(48)]]
                    at = at[np.isin(hashes[at], wanted[k])]
                    texts = np.searchsorted(words.first, at, "right") - 1
                    for i, t, h in zip(at.tolist(), texts.tolist(), hashes[at].view(np.int64).tolist(), strict=True):
                        found[t].append({"word": i - int(words.first[t]), "run_hash": h, "run_text": words.text(i, i + k)})
                hits += found
            rows = pa.array(range(row, row + len(counts)), pa.int64())
            row += len(counts)
            yield pa.RecordBatch.from_arrays(
                [rows, batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hits, HIT)],
                ["row", "doc_id", "n_words", "hits"])

    positions = spark.createDataFrame(runs, "template int, label string, exact boolean, run int, runs int, position long, "
                                            "run_hash long, run_text string")
    votes = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(vote, VOTERS) \
        .select("row", "doc_id", "n_words", F.explode_outer("hits").alias("hit")).select("row", "doc_id", "n_words", "hit.*") \
        .join(F.broadcast(positions), ["run_hash", "run_text"], "left")
    document, template = ["row", "doc_id", "n_words"], ["template", "label", "exact", "run", "runs"]
    diagonals = votes.groupBy(*document, *template, (F.col("word") - F.col("position")).alias("diagonal")) \
        .agg(F.collect_set("position").alias("voters"), F.min("word").alias("start"), F.max("word").alias("last"))
    # Phrases keep each diagonal to itself; notices join those close by.
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > MERGE_GAP)
    groups = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("span", F.sum("apart").over(in_order))
    spans = groups.groupBy(*document, *template, "span").agg(
        F.min("start").alias("start"), (F.max("last") + F.max("run")).alias("end"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("voters")))) / F.max("runs")).alias("cover"))
    kept = F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVER)
    span = F.when(kept, F.struct("label", "exact", "start", "end", "cover"))
    return spans.select(*document, span.alias("s")).select(*document, "s.*")


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Licenses that each document below ``path`` names.

    Returns doc_id, n_words, n_base (places of the plain license phrases),
    first_word and last_word (smallest and largest start of one), base_labels (from
    those phrases), labels (notices too), score (best cover of any template).
    """
    spans = scan_licenses(spark.read.parquet(f"{path}/documents.parquet"))
    start, label = F.when(F.col("exact"), F.col("start")), F.when(F.col("exact"), F.col("label"))

    def joined(column: Column | str) -> Column:
        return F.array_join(F.sort_array(F.collect_set(column)), ",")

    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(label).alias("base_labels"), joined("label").alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score")).drop("row")
