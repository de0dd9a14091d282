"""Prepares a document corpus for training: filter, deduplicate, decontaminate, tokenize.

Each stage takes (session, documents, tables folder) and returns what it keeps. ``run``
writes every stage's result to the shared checkpoint folder, so a lost executor or a failed
later stage never repeats an earlier one. The tables folder also holds ``labels`` (doc_id,
quality), which the quality model learns from, and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewind.llm.contamination import without_items
from rewind.llm.near_duplicates import without_near_duplicates
from rewind.llm.quality import keep_good, measure, train
from rewind.llm.repeats import without_repeats
from rewind.llm.staging import stored
from rewind.llm.tokenization import encode


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality label")
    return keep_good(docs, train(measure(docs), labels))


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return without_repeats(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the ids that a language model trains on."""
    return encode(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicate_documents),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_decontamination),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result adds ``token_ids`` to its columns."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
