"""Exact-threshold Jaccard join of documents on word shingles.

A document is the set of its distinct five-word shingles. Shingles are hashed
into groups, and the counts per group are the document's point in an index:
two sets share at most the sum of the smaller count of each group, so points
whose summed minima fall short are never compared in full.

Boxes around many such points cover nearly the whole space, so a tree that
descends by boxes would visit almost every leaf. The leaves here are formed
by equality instead: 48 slices of the hash range cut every set, and documents
with an equal slice meet in one leaf. At a Jaccard similarity of 0.8 a slice
is equal with a chance of 0.4 or more, so a link that meets in no leaf has a
chance below 1e-10, about that of a collision of the 64-bit hashes.

Leaves are worked in passes so that a large group of copies never yields all
its pairs. First every member is compared with the leaf's first document, then
those still apart with one drawn at random. Only leaves that even so hold
several components are searched, in blocks, for all pairs across components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value
from keyledger.llm import wordhash
from keyledger.llm.components import components
from keyledger.llm.tables import saved

ship_by_value(__name__)

SLICES = 48
PER_SLICE = 4      # shingles of a slice at most, on average
GROUPS = 512
TURNS = 1          # times that members still apart are compared with a drawn one
LEAF = 256         # members of a leaf that are compared within one task's block

# 100 * shared >= 80 * (size_a + size_b - shared); the same holds for an upper bound of the shared number
LINKED = "9L * shared >= 4L * (n_a + n_b)"


def shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text in the batch."""
    for part in wordhash.slices(batch, "text"):
        hashes, first = wordhash.word_hashes(*wordhash.text_bytes(part.column("text")))
        all_grams = wordhash.grams(hashes, tuple(range(words)))
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(all_grams[a:b - words + 1])
            else:  # the whole short text as one shingle, or nothing
                yield wordhash.grams(hashes[a:b], tuple(range(b - a))) if b > a else hashes[:0]


def _slice_keys(s: np.ndarray) -> np.ndarray:
    """Keys of the set's non-empty slices, for each size class a partner may be in."""
    keys = []
    top = SLICES * PER_SLICE
    for n in {len(s), len(s) * 5 // 4}:
        level = max(0, int(np.ceil(np.log2(max(n, 1) / top))))
        shift = np.uint64(64 - level) if level else None
        low = s if shift is None else s[:np.searchsorted(s, np.uint64(1) << shift)]
        place = (low << np.uint64(level)) >> np.uint64(32)
        place = (place * np.uint64(SLICES)) >> np.uint64(32)
        size = np.bincount(place.astype(np.int64), minlength=SLICES)
        total = np.zeros(SLICES, np.uint64)
        np.add.at(total, place.astype(np.int64), wordhash.mix(low))
        # A lone shingle says little about a set of many: it may come from a line that all share.
        full = size >= (2 if len(low) >= 2 * SLICES else 1)
        which = np.flatnonzero(full).astype(np.uint64)
        keys.append(wordhash.mix(total[full] + which * wordhash.BASE + np.uint64(level)))
    return np.unique(np.concatenate(keys)).view(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """Counts in one byte each, or in four if one is too large for that."""
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def _unpacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed counts as one row each."""
    rows = [np.frombuffer(c, np.uint8 if len(c) == GROUPS else np.uint32) for c in column.to_pylist()]
    return np.stack(rows) if rows else np.zeros((0, GROUPS), np.uint8)


def _points(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digest, keys, counts = [], [], [], []
            for s in shingle_sets(batch, words):
                n.append(len(s))
                digest.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                keys.append(_slice_keys(s) if len(s) else np.zeros(0, np.int64))
                counts.append(_packed(np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)))
            yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                                  ["id", "n", "digest", "keys", "counts"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("id"), pa.array([s.tobytes() for s in shingle_sets(batch, words)], pa.binary())],
                                  ["id", "shingles"])
    return run


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose summed minima allow a link."""
    for batch in batches:
        most = np.minimum(_unpacked(batch.column("c_a")), _unpacked(batch.column("c_b"))).sum(1, dtype=np.int64)
        size = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(9 * most >= 4 * size))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact number of shingles that the two sets of each pair share."""
    for batch in batches:
        shared = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                  for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist())]
        yield pa.record_batch([*(batch.column(c) for c in ("a", "b", "n_a", "n_b")), pa.array(shared, pa.int64())],
                              ["a", "b", "n_a", "n_b", "shared"])


def _across(rows: pa.Table) -> pa.Table:
    """Pairs of one block pair whose summed minima allow a link, across components."""
    n, label = rows["n"].to_numpy(), rows["label"].to_numpy()
    ids, home = rows["id"].to_numpy(), rows["home"].to_numpy()
    counts = _unpacked(rows["counts"])
    out = []
    for i in np.flatnonzero(home):
        near = np.flatnonzero((label != label[i]) & ((ids > ids[i]) | ~home) & (5 * n >= 4 * n[i]) & (4 * n <= 5 * n[i]))
        most = np.minimum(counts[near], counts[i]).sum(1, dtype=np.int64)
        near = near[9 * most >= 4 * (n[near] + n[i])]
        out.append(np.stack([np.minimum(ids[near], ids[i]), np.maximum(ids[near], ids[i])]))
    a, b = np.concatenate(out, 1) if out else np.zeros((2, 0), np.int64)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _verified(pairs: DataFrame, texts: DataFrame, points: DataFrame, words: int) -> DataFrame:
    """The pairs whose sets are similar enough, bounded first and then counted exactly."""
    for side in "ab":
        pairs = pairs.join(points.select(F.col("id").alias(side), F.col("n").alias("n_" + side),
                                         F.col("counts").alias("c_" + side)), side)
    pairs = saved(pairs.select("a", "b", "n_a", "n_b", "c_a", "c_b").mapInArrow(
        _possible, "a long, b long, n_a long, n_b long"), "jaccard-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = texts.join(ids, "id", "left_semi").mapInArrow(_sets(words), "id long, shingles binary")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias("set_" + side)), side)
    counted = pairs.select("a", "b", "n_a", "n_b", "set_a", "set_b").mapInArrow(
        _shared, "a long, b long, n_a long, n_b long, shared long")
    return counted.where(LINKED).select("a", "b")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """(leaf, id, label) of the members, with the component that the links so far give them."""
    label = components(links).withColumnRenamed("node", "id")
    return members.join(label, "id", "left").select("leaf", "id", F.coalesce("component", "id").alias("label"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest id reachable by links. A text with
    fewer than ``words`` words is one shingle; a null, empty or blank text has
    none and links with nothing. Ids must be distinct whole numbers; rows with
    a null id are kept, each on its own with a null component. Other columns
    of ``docs`` are not read. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    points = saved(texts.mapInArrow(_points(words), "id long, n long, digest binary, keys array<long>, counts binary"),
                   "jaccard-points")
    # Equal sets are one point, carried by their smallest id.
    classes = points.where("n > 0 and id is not null").groupBy("n", "digest").agg(F.min("id").alias("rep"))
    distinct = saved(points.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").drop("digest"), "jaccard-distinct")

    members = distinct.select("id", F.explode("keys").alias("leaf"))
    first = members.groupBy("leaf").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("leaf", "a")
    members = saved(members.join(first, "leaf"), "jaccard-leaves")
    pairs = members.where("id > a").select("a", F.col("id").alias("b")).distinct()
    links = saved(_verified(pairs, texts, distinct, words), "jaccard-links")

    tested, others = pairs, members.where("id > a").select("leaf", "id")
    members = members.select("leaf", "id")
    for turn in range(TURNS):
        # Members still apart from their leaf's component meet another one, drawn anew for every leaf.
        apart = _labelled(members, links)
        drawn = apart.groupBy("leaf").agg(F.min(F.struct(F.xxhash64("id", "leaf", F.lit(turn)), "id", "label")).alias("d"),
                                          F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        pairs = apart.join(drawn, "leaf").where("label != d.label").select(
            F.least("id", "d.id").alias("a"), F.greatest("id", "d.id").alias("b")).distinct()
        pairs = saved(pairs.join(tested, ["a", "b"], "left_anti"), "jaccard-drawn")
        links = saved(links.union(_verified(pairs, texts, distinct, words)), "jaccard-links")
        tested = tested.union(pairs)

    # A leaf's first document has met all others already.
    members = _labelled(others, links)
    # Most members of a leaf share one label and need not meet each other, only the rest. Both kinds
    # are dealt into blocks, the rest's first; each pair of blocks with one of the rest's is one group of work.
    labels = members.groupBy("leaf", "label").count()
    mixed = labels.groupBy("leaf").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.max("count").alias("most"),
                                       F.sum("count").alias("size")).where("size > most") \
        .select("leaf", "main", F.ceil(F.col("most") / LEAF).alias("main_blocks"), F.ceil((F.col("size") - F.col("most")) / LEAF).alias("rest_blocks"))
    dealt = members.join(mixed, "leaf").withColumn("block", F.when(
        F.col("label") == F.col("main"), F.col("rest_blocks") + F.pmod(F.xxhash64("id"), "main_blocks")).otherwise(F.pmod(F.xxhash64("id"), "rest_blocks")))
    meets = F.when(F.col("label") == F.col("main"), F.col("rest_blocks")).otherwise(F.col("rest_blocks") + F.col("main_blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1))).select(
        "leaf", "id", "label", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
        (F.col("block") <= F.col("other")).alias("home"))
    across = dealt.join(distinct.select("id", "n", "counts"), "id").groupBy("leaf", "x", "y").applyInArrow(_across, "a long, b long")
    more = _verified(across.distinct().join(tested, ["a", "b"], "left_anti"), texts, distinct, words)

    final = components(links.union(more))
    by_rep = classes.join(final.withColumnRenamed("node", "rep"), "rep", "left").select(
        "n", "digest", F.coalesce("component", "rep").alias("component_id"))
    return points.select("id", "n", "digest").join(by_rep, ["n", "digest"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
