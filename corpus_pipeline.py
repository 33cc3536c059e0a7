"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table, and
writes its own. All stages but the last return the columns of ``documents``;
the last returns the pieces of the packed sequences. Rows are judged one by
one, also where a doc_id is repeated or missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpack.llm import personal_data
from pickpack.llm.decontamination import build_index, holds_benchmark
from pickpack.llm.languages import UNKNOWN, fit, language
from pickpack.llm.near_duplicates import near_duplicate_groups
from pickpack.llm.packing import pack
from pickpack.llm.shared_tables import written
from pickpack.llm.token_ids import default_tokenizer


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents in one of the learned languages; others, and those without any letters, go. A missing lang is filled in."""
    found = _free_name(docs, "found")
    named = docs.withColumn(found, language(F.col("text"), fit(docs))).where(F.col(found) != UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    # Written, so that all steps see the same row numbers.
    row = _free_name(docs, "row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first).select(F.col("first")[row].alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    index = build_index(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    return docs.where(~holds_benchmark(F.col("text"), index))


def without_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return docs.withColumn("text", personal_data.without_personal_data(F.col("text"))) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Pieces of the documents in sequences of 2,048 tokens with a steady mixture of sources."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data removal", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents below ``path``."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, path), name.replace(" ", "-"))
    return docs
