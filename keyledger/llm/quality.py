"""Quality scores by co-training a text classifier and a metadata classifier.

One view of a document is its content: what share of it is upper case, symbols
or repeated words. The other is what is known without reading it: source,
language, length and layout. Each view has its own logistic classifier. In each
round both name those of all unlabelled documents that they are surest of, and
the other one learns from these. At the end each view's chances are calibrated on
labelled rows held back from training, and both are combined to score all documents.

Features of all documents are written once. A round reads them a few times and
brings back sums only: how many documents have which score, and the slopes and
bends that a logistic fit needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger._workers import ship_by_value
from keyledger.llm import wordhash
from keyledger.llm.tables import saved

ship_by_value(__name__)

SOURCES = 64  # hash slots for source and language
VIEWS = (slice(0, 10), slice(10, 10 + SOURCES + 3))  # content and metadata features
SURE = 3.0    # log odds, a chance of 0.95, from which a pseudo-label can be given
BINS = 10     # steps that scores are counted in, per unit of log odds
STEPS = 4     # Newton steps of a fit in each round, from the weights of the last one


def _kinds() -> np.ndarray:
    """Kind of each byte: 0 other, 1 upper, 2 lower or part of a longer character, 3 digit, 4 sentence mark, 5 symbol, 6 white space."""
    kind = np.zeros(256, np.int64)
    kind[65:91], kind[97:123], kind[128:], kind[48:58] = 1, 2, 2, 3
    for k, chars in ((4, b".,;:'\"-()?"), (5, b"!#$%&*+/<=>@[\\]^_`{|}~"), (6, b" \t\n\v\f\r")):
        kind[list(chars)] = k
    return kind


def content(column: pa.Array) -> np.ndarray:
    """Content features of each whole text; an empty text has zeros."""
    kinds, rows = _kinds(), []
    for part in wordhash.slices(pa.record_batch([column], ["text"]), "text"):
        data, offsets = wordhash.text_bytes(part.column("text"))
        words, first = wordhash.word_hashes(data, offsets)
        again = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            n, size = max(1, b - a), max(1, offsets[i + 1] - offsets[i])
            share = np.bincount(kinds[data[offsets[i]:offsets[i + 1]]], minlength=7) / size
            rows.append([*share, again[a + 1:b].sum() / n, len(np.unique(words[a:b])) / n ** 0.9, min(size / n, 40) / 10])
    return np.array(rows, float).reshape(-1, 10)


def metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Source and language by hash slot, and the sizes of text and lines; nulls have a slot of their own."""
    out = np.zeros((len(batch), SOURCES + 3))
    for column in ("source", "lang"):
        for i, value in enumerate(batch.column(column).to_pylist()):
            out[i, zlib.crc32(f"{column}={value}".encode()) % SOURCES] = 1
    chars = np.log1p(np.array(batch.column("chars").to_pylist(), float))
    lines = np.log1p(np.array(batch.column("lines").to_pylist(), float))
    out[:, SOURCES:] = np.stack([chars / 5, lines / 3, (chars - lines) / 5], 1)
    return out


def _sums(x: np.ndarray, y: np.ndarray, weight: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Slope and bend of the logistic likelihood at ``w``, as one list that adds up over rows."""
    x = np.concatenate([x, np.ones((len(x), 1))], 1)
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return np.concatenate([x.T @ (weight * (y - p)), ((x * (weight * p * (1 - p))[:, None]).T @ x).ravel()])


def _step(w: np.ndarray, sums: np.ndarray, prior: float = 1.0) -> np.ndarray:
    """``w`` after one damped Newton step; the last weight is the intercept."""
    slope, bend = sums[:len(w)], sums[len(w):].reshape(len(w), len(w))
    step = np.linalg.solve(bend + prior * np.eye(len(w)), slope - prior * w)
    return w + step / max(1.0, np.abs(step).max() / 5)


def _fit(x: np.ndarray, y: np.ndarray, prior: float = 1.0) -> np.ndarray:
    w = np.zeros(x.shape[1] + 1)
    for _ in range(40):
        w = _step(w, _sums(x, y, np.ones(len(y)), w), prior)
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def _bins(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Which step of the log odds each row falls in, from 0."""
    return np.floor((_logit(x, w) + 30) * BINS).astype(int)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), VIEWS[1].stop)


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``measure`` over the features of all rows, added up per task and then by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += measure(_matrix(batch.column("x")))
        total = np.round(total * 65536) / 65536  # such numbers add up to the same in any order
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(total[at])], ["at", "value"])

    found = rows.select("x").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size)
    out[found["at"].to_numpy(int)] = found["value"]
    return out


def _surest(counts: np.ndarray, share: float, base: float) -> tuple[int, int, float, float]:
    """Last bin of sure negatives, first bin of sure positives, and how many rows lie in each.

    Both classes keep their share ``base``; rows with equal scores stay together.
    """
    wanted = share * counts.sum()
    low = min(np.searchsorted(np.cumsum(counts), wanted * (1 - base)), int((30 - SURE) * BINS) - 1)
    high = max(len(counts) - 1 - np.searchsorted(np.cumsum(counts[::-1]), wanted * base), int((30 + SURE) * BINS))
    return int(low), int(high), counts[:low + 1].sum(), counts[high:].sum()


def co_train(x: np.ndarray, label: np.ndarray, others: DataFrame, rounds: int = 5, share: float = 0.05) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views and of their combination.

    ``x`` and ``label`` are the labelled rows and ``others(x)`` all unlabelled
    ones. Round r takes the surest ``r * share`` of the others; together they
    weigh as much as that share of the labelled rows, however many they are.
    """
    if len(np.unique(label)) < 2:
        return [np.zeros(v.stop - v.start + 1) for v in VIEWS], np.array([0, 0, SURE * (2 * label[0] - 1) if len(label) else 0.0])
    held = np.arange(len(label)) % 4 == 0
    if len(np.unique(label[held])) < 2 or len(np.unique(label[~held])) < 2:
        held, used = np.ones(len(label), bool), np.ones(len(label), bool)
    else:
        used = ~held
    base, ones = label[used].mean(), np.ones(used.sum())
    weights = [_fit(x[used, v], label[used]) for v in VIEWS]
    sizes = [len(w) * (len(w) + 1) for w in weights]
    width = 60 * BINS + 1
    for r in range(1, rounds + 1):
        named = list(weights)  # what the views say at the start of the round
        counts = _total(others, lambda m: np.concatenate(
            [np.bincount(_bins(m[:, v], w), minlength=width) for v, w in zip(VIEWS, named)]), 2 * width)
        if not counts.any():
            break
        sure = [_surest(c, r * share, base) for c in (counts[:width], counts[width:])]
        mass = r * share * used.sum()

        def lessons(m: np.ndarray) -> np.ndarray:
            parts = []
            for k, v in enumerate(VIEWS):
                low, high, n_low, n_high = sure[1 - k]
                bins = _bins(m[:, VIEWS[1 - k]], named[1 - k])
                weight = np.where(bins <= low, mass * (1 - base) / max(n_low, 1), np.where(bins >= high, mass * base / max(n_high, 1), 0))
                # Scaled by the number of rows, so that rounding stays as small when a row weighs little.
                parts.append(_sums(m[:, v], (bins >= high).astype(float), weight * scale, weights[k]))
            return np.concatenate(parts)

        scale = max(1.0, counts[:width].sum() / used.sum())
        for _ in range(STEPS):
            learned = _total(others, lessons, sum(sizes)) / scale
            weights = [_step(w, _sums(x[used, v], label[used], ones, w) + part)
                       for v, w, part in zip(VIEWS, weights, np.split(learned, sizes[:1]))]
    both = np.stack([_logit(x[held, v], w) for v, w in zip(VIEWS, weights)], 1)
    return weights, _fit(both, label[held], 0.1)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  lang_col: str = "lang", max_labelled: int = 8_000) -> DataFrame:
    """``doc_id, score`` for every document; score is the chance that it is of good quality.

    ``labels(id, label)`` covers some documents with 0 or 1; an id with several
    labels has the largest. At most ``max_labelled`` labelled rows are learned
    from directly, those whose hashed ids are smallest; only their features
    reach the driver, 77 numbers each. All other documents take part in
    co-training. Null texts count as empty, null sources and languages as a
    value of their own. Rows with repeated or null ids each get a score. Without
    labels every score is one half. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.col(source_col).alias("source"), F.col(lang_col).alias("lang"))
    docs = docs.withColumns({"chars": F.length("text"), "lines": F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.concatenate([content(batch.column("text")), metadata(batch)], 1).astype(np.float32)
            yield pa.record_batch([batch.column("doc_id"), pa.array(list(values), pa.list_(pa.float32()))], ["doc_id", "x"])

    row = T.StructType([docs.schema["doc_id"], T.StructField("x", T.ArrayType(T.FloatType()))])
    rows = saved(docs.mapInArrow(measured, row), "quality-features")
    labels = labels.where("label is not null").groupBy(F.col("id").alias("doc_id")).agg(F.max("label").cast("double").alias("label"))
    drawn = labels.join(rows.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    drawn = saved(drawn, "quality-labels")
    sample = rows.join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    sample = sample.iloc[np.argsort([zlib.crc32(str(i).encode()) for i in sample["doc_id"]], kind="stable")]  # the same order in every run
    x = np.array(sample["x"].tolist(), float).reshape(len(sample), VIEWS[1].stop)
    others = rows.join(F.broadcast(drawn), "doc_id", "left_anti")
    weights, combined = co_train(x, sample["label"].to_numpy(float), others)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch.column("x"))
            both = np.stack([_logit(m[:, v], w) for v, w in zip(VIEWS, weights)], 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-_logit(both, combined))))], ["doc_id", "score"])

    return rows.mapInArrow(scored, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))
