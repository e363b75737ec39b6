"""Turns a table of documents into clean, distinct, tokenised training text.

Each stage takes the rows that the one before it kept, reads them from Parquet
and returns a DataFrame. All but the last return the columns of ``documents``,
whatever further columns those have. Null and empty texts pass every stage and
have no tokens; a row with a null id is never taken for a copy of another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.decontaminate import mark_leaks
from keyledger.llm.jaccard_join import jaccard_components
from keyledger.llm.jobs import TOXIC, tokenizer_model
from keyledger.llm.line_dedup import drop_repeated_runs
from keyledger.llm.subwords import encode_texts
from keyledger.llm.tables import table
from keyledger.llm.toxicity import score_toxicity, train_toxicity
from keyledger.session import scratch_path

ADDED = "corpus_pipeline:"  # begins the names of columns that a stage adds and drops, so that they clash with none


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from all labels."""
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model, score = train_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), labels), ADDED + "score"
    return score_toxicity(docs, model, score_col=score).where(F.col(score) < TOXIC).drop(score)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages an earlier document has; documents with nothing left go."""
    count = ADDED + "lines_removed"
    cut, changed = drop_repeated_runs(docs, count_col=count), F.col(count) > 0
    cut = cut.where(~changed | (F.trim(F.replace("text", F.lit("\n"), F.lit(" "))) != ""))
    return cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).drop(count)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document by id of every group of near copies."""
    copies = jaccard_components(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = ADDED + "items"
    return mark_leaks(docs, table(spark, folder, "benchmark"), found_col=found).where(F.size(found) == 0).drop(found)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and the piece ids of its text."""
    return encode_texts(docs, tokenizer_model(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``folder``, each written to the shared folder first."""
    work, docs = scratch_path(spark, "corpus"), table(spark, folder, "documents")
    for name, stage in STAGES:
        path = os.path.join(work, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
