"""Corpus operators applied to whole tables: functions of (session, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewind.llm.collocations import collocations
from rewind.llm.contamination import contained_items
from rewind.llm.html_text import extract_text
from rewind.llm.language import identify, learn
from rewind.llm.near_duplicates import near_duplicates
from rewind.llm.near_vectors import near_vectors
from rewind.llm.quality import THRESHOLD, measure, score_measured, train
from rewind.llm.repeats import repeats
from rewind.llm.tokenization import decode, encode
from rewind.llm.url_rules import judge_urls
from rewind.llm.whitening import whitened_vectors

#: Rules that the crawl's urls are judged by: host, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents, with the document kept for each."""
    return near_duplicates(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of the training."""
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 5 = 0"), F.lit(False))
    measured = measure(_table(spark, folder, "documents"))
    labels = _table(spark, folder, "labels").where(~held_out).selectExpr("doc_id", "quality label")
    scored = score_measured(measured, train(measured, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of the training."""
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 4 = 2"), F.lit(False))
    docs = _table(spark, folder, "documents")
    found = identify(docs, learn(docs.where(~held_out), vocabulary))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    tokens = decode(encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return tokens.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.expr("decoded <=> text").alias("round_trip"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings that nearly coincide within a label."""
    return near_vectors(_table(spark, folder, "embeddings"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its url."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere too."""
    found = repeats(_table(spark, folder, "documents"))
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of all embeddings along their first 8 principal components, scaled to variance 1."""
    return whitened_vectors(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language of the documents."""
    return collocations(_table(spark, folder, "documents"))
