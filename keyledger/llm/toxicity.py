"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs with one word skipped, each
present or absent in the text. FTRL-proximal keeps a learning rate per
feature, and its L1 term sets most weights to exactly zero, so the model that
executors receive is a short list of slots and weights, never more than 2**20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value
from keyledger.llm import wordhash

ship_by_value(__name__)

SLOTS = 1 << 20
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
GRAMS = ((0,), (0, 1), (0, 2))
ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.01


def features(batch: pa.RecordBatch, column: str = "text") -> Iterator[np.ndarray]:
    """Slots of each text's n-grams and skip-grams, repeats included."""
    for part in wordhash.slices(batch, column):
        words, first = wordhash.word_hashes(*wordhash.text_bytes(part.column(column)), PUNCTUATION)
        slots = [(wordhash.grams(words, g) & np.uint64(SLOTS - 1)).astype(np.int32) for g in GRAMS]
        for a, b in zip(first[:-1], first[1:]):
            yield np.concatenate([s[a:max(a, b - max(g))] for s, g in zip(slots, GRAMS)])


def _calibrated(total: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn held-back totals into chances, by Newton steps.

    A weak prior keeps the slope near one where the two classes do not mix.
    """
    x = np.stack([total, np.ones(len(total))], 1)
    beta, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (label - p) - 0.1 * (beta - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta = beta + step / max(1.0, np.abs(step).max())
    return (beta[0], beta[1]) if beta[0] > 0 else (1.0, 0.0)


def _train(epochs: int):
    """Weights learned from the labelled texts; every fifth is held back to calibrate them."""
    def run(rows: pa.Table) -> pa.Table:
        label = rows["label"].to_numpy()
        inputs = [np.unique(np.append(x, SLOTS)) for batch in rows.select(["text"]).combine_chunks().to_batches()
                  for x in features(batch)]  # slot SLOTS is the intercept
        order = np.random.default_rng(7)
        mixed = order.permutation(len(inputs))
        held, used = (mixed[::5], np.delete(mixed, np.s_[::5])) if len(inputs) >= 50 else (mixed[:0], mixed)
        z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
        l1 = np.full(SLOTS + 1, L1)
        l1[SLOTS] = 0

        def weights(at):
            return np.where(np.abs(z[at]) <= l1[at], 0, (np.sign(z[at]) * l1[at] - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

        for _ in range(epochs):
            for i in order.permutation(used):
                x = inputs[i]
                w = weights(x)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label[i]
                z[x] += g - (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / ALPHA * w
                n[x] += g * g
        w = weights(np.arange(SLOTS + 1))
        if 0 < label[held].sum() < len(held):
            slope, offset = _calibrated(np.array([w[inputs[i]].sum() for i in held]), label[held])
            w *= slope
            w[SLOTS] += offset
        keep = np.flatnonzero(w)
        return pa.table({"slot": pa.array(keep, pa.int64()), "weight": pa.array(w[keep], pa.float64())})
    return run


def train_toxicity(texts: DataFrame, labels: DataFrame, max_rows: int = 16_000, epochs: int = 6) -> pd.DataFrame:
    """Slots and weights learned from ``texts(id, text)`` and ``labels(id, label)``.

    At most ``max_rows`` labelled ids are used, those whose hashes are smallest,
    so that one task can learn from them in order. They are drawn from the ids
    alone and then sent to where the texts are. Null labels are ignored, and an
    id with several labels has the largest. Without rows the model is empty and
    every text scores one half.
    """
    labels = labels.where("label is not null").groupBy("id").agg(F.max("label").cast("double").alias("label"))
    drawn = labels.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(max_rows)
    chosen = texts.select("id", "text").join(F.broadcast(drawn), "id").select(F.lit(0).alias("all"), "text", "label")
    return chosen.groupBy("all").applyInArrow(_train(epochs), "slot long, weight double").toPandas()


def score_toxicity(docs: DataFrame, model: pd.DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col`` from 0 to 1, the chance that the whole text is toxic.

    Null and empty texts get the score of the intercept alone. A column of
    that name that ``docs`` already has is replaced.
    """
    docs = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model["slot"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, weight = shared.value
        dense = np.zeros(SLOTS + 1)
        dense[slot] = weight
        for batch in batches:
            totals = []
            for x in features(batch, text_col):
                x = np.unique(x[dense[x] != 0])
                totals.append(dense[SLOTS] + dense[x].sum())
            score = 1 / (1 + np.exp(-np.clip(np.array(totals, float), -30, 30)))
            yield pa.record_batch([*batch.columns, pa.array(score)], [*names, score_col])

    return docs.mapInArrow(run, docs.withColumn(score_col, F.lit(0.0)).schema)
