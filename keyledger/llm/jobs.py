"""Corpus jobs over a folder of tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.article_text import extract_articles
from keyledger.llm.decontaminate import mark_leaks
from keyledger.llm.fingerprints import fingerprint_edits
from keyledger.llm.jaccard_join import jaccard_components
from keyledger.llm.line_dedup import drop_repeated_runs
from keyledger.llm.near_vectors import link_near_vectors
from keyledger.llm.personal_data import find_personal_data
from keyledger.llm.quality import score_quality
from keyledger.llm.subwords import decode_ids, encode_texts
from keyledger.llm.tables import table
from keyledger.llm.toxicity import score_toxicity, train_toxicity
from keyledger.llm.url_filter import filter_urls

TOXIC = 0.7  # score from which a document counts as toxic

# Hosts and paths the crawl accepts or refuses outright: verdict, host, path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _held_out():
    """Rows that classifiers do not learn from, so that their labels can test them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def tokenizer_model(spark: SparkSession, folder: str | None = None) -> bytes:
    """The SentencePiece model file, half a megabyte, from ``folder`` or TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return bytes(spark.read.format("binaryFile").load(path if "://" in path else "file://" + path).first()["content"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the group of near copies it is in."""
    return jaccard_components(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses the crawl accepts."""
    return filter_urls(table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from two thirds of the labelled ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~_held_out()).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return score_toxicity(docs, train_toxicity(docs.withColumnRenamed("doc_id", "id"), labels)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they bear a change of half the text."""
    return fingerprint_edits(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return drop_repeated_runs(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items whose passages each document holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = mark_leaks(docs, table(spark, folder, "benchmark")).drop("text")
    return found.withColumn("contaminated", F.size("leaked_items") > 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds emails, IP addresses, card or phone numbers."""
    return find_personal_data(table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page."""
    return extract_articles(table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is worth keeping, learned from two thirds of the labelled ids."""
    labels = table(spark, folder, "labels").where(~_held_out()).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return score_quality(table(spark, folder, "documents"), labels).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).alias("keep"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's piece ids, and the text they decode to."""
    model = tokenizer_model(spark)
    return decode_ids(encode_texts(table(spark, folder, "documents"), model), model)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings, of which the first row of each is kept."""
    return link_near_vectors(table(spark, folder, "embeddings"))
