"""Hard negatives for contrastive training: near rows of another label.

An anchor's positives are the rows of its label that score highest with it. A
hard negative of an anchor and a positive is a row of another label whose score
lies within a band below the positive's. Scores are inner products of whole
numbers, so ties and band edges are exact.

Anchors are worked on in blocks of bounded size that every executor receives;
the rows never move. Within a task, most rows are settled by summaries: cut into
equal segments, two vectors have an inner product within the sum over segments
of the product of their means, give or take the product of their deviations.
Both sides of that bound are inner products of short vectors themselves. Pairs
that a few segments leave open are bounded again with finer ones, and those that
are still open are scored in full.

Each block is first matched with a small share of the rows. Its scores are a
floor that all later candidates have to reach, so what the tasks return does not
grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value
from keyledger.llm.tables import saved
from keyledger.llm.vectors import matrix, usable, width
from keyledger.session import scratch_path

ship_by_value(__name__)

SEGMENTS = (4, 16)     # segments of a vector, coarse ones first
FEW = 0.03             # share of open pairs that is cheaper to score one by one
PAIRS = 1 << 21        # scores held at once
LARGEST = 1 << 22      # scaled components are held within this, so that scores fit a long
BLOCK = 8192           # anchors worked on at once
SHARE = 32             # one row in so many sets the first floor


def summaries(x: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that inner products add up to the bounds."""
    size = -(-x.shape[1] // parts)
    x = np.pad(x, ((0, 0), (0, parts * size - x.shape[1]))).reshape(len(x), parts, size)
    mean = x.mean(2)
    return mean * np.sqrt(size), np.sqrt(((x - mean[:, :, None]) ** 2).sum(2))


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a @ b.T).astype(np.int64) if most < 2 ** 53 else a.astype(np.int64) @ b.astype(np.int64).T


def within(a: np.ndarray, b: np.ndarray, open_: np.ndarray, low: np.ndarray, high: np.ndarray):
    """(row of a, row of b, score) of the open pairs that score from ``low`` to ``high``, given per row of a."""
    for parts in SEGMENTS:
        if parts >= a.shape[1]:
            break
        (mean_a, dev_a), (mean_b, dev_b) = summaries(a, parts), summaries(b, parts)
        middle, spread = mean_a @ mean_b.T, dev_a @ dev_b.T
        spread += 1 + 1e-9 * (np.abs(middle) + spread)  # room for rounding
        open_ = open_ & (middle + spread >= low[:, None]) & (middle - spread <= high[:, None])
        if open_.mean() < FEW:
            i, j = np.nonzero(open_)
            score = np.concatenate([np.zeros(0, np.int64)] + [
                np.einsum("ij,ij->i", a[i[k:k + 65536]].astype(np.int64), b[j[k:k + 65536]].astype(np.int64))
                for k in range(0, len(i), 65536)])
            good = (score >= low[i]) & (score <= high[i])
            return i[good], j[good], score[good]
    score = _scores(a, b)
    i, j = np.nonzero(open_ & (score >= low[:, None]) & (score <= high[:, None]))
    return i, j, score[i, j]


def _first(found: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` columns of (anchor, slot, score, id) for each anchor and slot."""
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    start = np.concatenate(([True], (np.diff(found[0]) != 0) | (np.diff(found[1]) != 0))) if found.size else np.zeros(0, bool)
    place = np.arange(found.shape[1]) - np.flatnonzero(start)[np.cumsum(start) - 1]
    return found[:, place < most]


def _search(shared, same: bool, most: int, dims: int):
    """The task's first ``most`` rows for each slot of each anchor: rows of its label, or of others.

    A slot takes scores from its ``low`` to its ``high``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, low, high = shared.value
        low, best = low.copy(), np.zeros((4, 0), np.int64)
        step = max(1, PAIRS // len(ids))
        for batch in batches:
            for k in range(0, len(batch), step):
                part = batch.slice(k, step)
                vec_id, label = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                open_ = (labels[:, None] == label) == same
                if same:
                    open_ &= ids[:, None] != vec_id
                i, j, score = within(anchors, matrix(part.column("vector"), dims), open_, low.min(1), high.max(1))
                which, slot = np.nonzero((score[:, None] >= low[i]) & (score[:, None] <= high[i]))
                best = _first(np.concatenate([best, np.stack([i[which], slot, score[which], vec_id[j[which]]])], 1), most)
                # A full slot takes nothing below its last score.
                held = np.bincount(best[0] * low.shape[1] + best[1], minlength=low.size)
                full = np.flatnonzero(held == most)
                low.flat[full] = best[2][np.cumsum(held)[full] - 1]
        yield pa.record_batch([pa.array(x) for x in best], ["anchor", "slot", "score", "id"])
    return run


def _best(rows: DataFrame, block: tuple, low: np.ndarray, high: np.ndarray, same: bool, most: int, dims: int) -> DataFrame:
    """(anchor, slot, score, id, rank) of the first ``most`` of all ``rows`` for each slot."""
    def first(some: DataFrame) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast((*block, low, high))
        found = some.mapInArrow(_search(shared, same, most, dims), "anchor long, slot long, score long, id long")
        order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    floor = first(rows.where(F.pmod(F.xxhash64("id"), F.lit(SHARE)) == 0)).where(F.col("rank") == most).toPandas()
    low = low.copy()
    low[floor["anchor"], floor["slot"]] = floor["score"]
    return first(rows)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """Rows of other labels that score a little below each anchor's positives.

    A component x counts as floor(scale * x), and the score of two rows is the
    inner product of those numbers. Higher scores come first, ties by smaller
    id. ``is_anchor`` picks the anchors, such as ``F.col("vec_id") % 100 == 0``;
    their positives are their first ``positives`` other rows of the same label.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score`` for the first ``negatives`` rows of
    another label whose score is ``low_percent`` to ``high_percent`` of the
    positive's. A positive that scores below zero has none.

    Rows with a null label or vector, or a component that is null or not
    finite, take no part. Vectors of different lengths are compared as if the
    shorter ended in zeros. Scaled components count as 2**22 at most in size.
    Ids must be whole numbers; rows with equal ids are never each other's
    positives and otherwise count one by one. Other columns are not read. An
    empty table gives an empty result.
    """
    spark = rows.sparkSession
    scaled = F.transform(vector_col, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int"))
    rows = saved(rows.where(usable(vector_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "hard-negative-rows")
    dims, anchors = width(rows, "vector"), rows.where("anchor")
    blocks = -(-anchors.count() // BLOCK)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(f"{path}/block=none")
    for k in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow().combine_chunks()
        if not len(own):
            continue
        ids, labels = (own[c].to_numpy() for c in ("id", "label"))
        block = ids, labels, matrix(own["vector"].combine_chunks(), dims)
        least, most = np.full((len(ids), 1), -(1 << 62)), np.full((len(ids), 1), 1 << 62)
        near = _best(rows, block, least, most, True, positives, dims).toPandas()
        low, high = np.full((len(ids), positives), 1 << 62), np.full((len(ids), positives), -(1 << 62))
        place = near["anchor"], near["rank"] - 1
        low[place], high[place] = -(-low_percent * near["score"] // 100), high_percent * near["score"] // 100
        near = spark.createDataFrame(pa.table({
            "anchor": near["anchor"], "slot": near["rank"].astype("int64") - 1, "anchor_id": ids[near["anchor"]],
            "positive_id": near["id"], "positive_score": near["score"]}))
        found = _best(rows, block, low, high, False, negatives, dims).join(F.broadcast(near), ["anchor", "slot"])
        found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                     "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{path}/block={k}")
    return spark.read.schema(schema).parquet(f"{path}/block=*")
