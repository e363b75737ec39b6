"""I-Match fingerprints: hashes of the terms that say most about a text.

Terms count when their inverse document frequency lies in a band: very common
words are left out. Document frequencies are counted over all texts in 2**18
hash slots, a fixed size that every executor can hold, so a rare term shares
its slot's count and is never taken for rarer than that.

One hash of all such terms changes with a single word. So the lexicon is cut
into 64 random series of nested subsets, each half as large as the one before.
In each series a text uses the smallest subset that still holds one of its
terms, and hashes the sorted terms it has there. Two texts agree in a series
about as often as they share a term.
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

ship_by_value(__name__)

SLOTS = 1 << 18
SERIES = 64
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SEEDS = wordhash.mix(np.arange(1, SERIES + 1, dtype=np.uint64)) | np.uint64(1)


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct term hashes of each text."""
    for part in wordhash.slices(pa.record_batch([texts], ["text"]), "text"):
        words, first = wordhash.word_hashes(*wordhash.text_bytes(part.column("text")), PUNCTUATION)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(words[a:b])


def _slot(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(46)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per slot within one task, and their number in slot -1."""
    count, docs = np.zeros(SLOTS, np.int64), 0
    for batch in batches:
        docs += len(batch)
        for terms in _terms(batch.column("text")):
            count += np.bincount(np.unique(_slot(terms)), minlength=SLOTS) if len(terms) > 20_000 else 0
            if len(terms) <= 20_000:
                count[np.unique(_slot(terms))] += 1
    slots = np.flatnonzero(count)
    yield pa.record_batch([pa.array(np.append(slots, -1)), pa.array(np.append(count[slots], docs))], ["slot", "docs"])


def lexicon(docs: DataFrame, text_col: str = "text", min_idf: float = 3.0, max_idf: float = 12.0) -> np.ndarray:
    """Which of the 2**18 slots hold terms within the band, from all texts."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    rows = texts.mapInArrow(_frequencies, "slot long, docs long").groupBy("slot").agg(F.sum("docs").alias("docs")).toPandas()
    total = rows.loc[rows["slot"] < 0, "docs"].sum()
    rows = rows[rows["slot"] >= 0]
    idf = np.log(max(total, 1) / rows["docs"].to_numpy(float))
    keep = np.zeros(SLOTS, bool)
    keep[rows["slot"].to_numpy()[(idf >= min_idf) & (idf <= max_idf)]] = True
    return keep


def fingerprints(texts: pa.Array, keep: np.ndarray) -> np.ndarray:
    """A row of 64 hashes of 16 bits for each text.

    A text without terms in the band uses all its terms; one without any term
    has the fingerprint of the empty text.
    """
    out = np.zeros((len(texts), SERIES), np.uint16)
    for i, terms in enumerate(_terms(texts)):
        inside = terms[keep[_slot(terms)]]
        terms = inside if len(inside) else terms
        if not len(terms):
            continue
        best = np.full(SERIES, np.iinfo(np.uint64).max)
        total = np.zeros(SERIES, np.uint64)
        for at in range(0, len(terms), 4096):
            part = terms[at:at + 4096]
            draw = part[:, None] * _SEEDS
            draw ^= draw >> np.uint64(32)
            draw *= wordhash.BASE
            # The subset's size halves with every leading zero bit of the draw.
            low = np.minimum(best, draw.min(0))
            level = np.uint64(1) << np.minimum(63, np.floor(np.log2(low.astype(float) + 1)).astype(np.uint64) + np.uint64(1))
            old = np.uint64(1) << np.minimum(63, np.floor(np.log2(best.astype(float) + 1)).astype(np.uint64) + np.uint64(1))
            total[level != old] = 0
            total += (np.where(draw < level, part[:, None], np.uint64(0))).sum(0, dtype=np.uint64)
            best = low
        out[i] = (wordhash.mix(total) >> np.uint64(48)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of terms two texts have in common, from 0 to 1."""
    equal = (a == b).mean(-1)
    return 2 * equal / (1 + equal)


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows sorted by id within parts, each part closed by the row that follows it.

    Only the bounds of the parts, a few ids, pass through the driver.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("id", [i / parts for i in range(1, parts)], 0.25 / parts)))
    part = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col("id"))) if bounds else F.lit(0)
    docs = docs.withColumn("part", F.coalesce(F.when(F.col("id").isNull(), -1), part))
    first = sorted((r["low"], r["part"]) for r in docs.where("id is not null").groupBy("part").agg(F.min("id").alias("low")).collect())
    before = {low: first[i - 1][1] for i, (low, _) in enumerate(first)}  # the first row also follows the last
    ends = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.lit(None).cast("map<bigint,int>")
    return docs.select("id", "text", F.explode(F.filter(F.array(
        F.struct(F.col("part").alias("part"), F.lit(False).alias("guest")),
        F.struct(ends[F.col("id")].alias("part"), F.lit(True).alias("guest"))), lambda p: p.part.isNotNull())).alias("at")) \
        .select("at.part", "at.guest", "id", "text").repartition("part").sortWithinPartitions("part", "guest", "id")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their edited forms, with likenesses.

    The edited form replaces the last half of a text by the start of the next
    document's, in order of id; the last document is followed by the first.
    Null texts count as empty. Ids must be distinct whole numbers; a row with
    a null id is followed by another such row or by an empty text. Columns
    other than the two named are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = shared.value

        def out(rows: list, marks: np.ndarray, following: list, next_marks: np.ndarray) -> pa.RecordBatch:
            edited = [t[:len(t) - len(t) // 2] + u[:len(t) // 2] for (_, _, _, t), u in zip(rows, following)]
            changed = fingerprints(pa.array(edited, pa.large_string()), keep)
            return pa.record_batch([
                pa.array([r[2] for r in rows], pa.int64()), pa.array([len(r[3]) for r in rows], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array([m.tobytes().hex() for m in marks], pa.string()), pa.array([m.tobytes().hex() for m in changed], pa.string()),
                pa.array(likeness(marks, changed)), pa.array(likeness(marks, next_marks))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        held, mark = [], np.zeros((0, SERIES), np.uint16)  # the last row so far, whose next is still to come
        for whole in batches:
            for batch in wordhash.slices(whole, "text", 8 << 20):
                rows = held + list(zip(*(c.to_pylist() for c in batch.columns)))
                marks = np.concatenate([mark, fingerprints(batch.column("text"), keep)])
                last = len(rows) - 1
                own = [i for i in range(last) if not rows[i][1]]
                if own:
                    same = np.array([rows[i][0] == rows[i + 1][0] for i in own])
                    yield out([rows[i] for i in own], marks[own], [rows[i + 1][3] if s else "" for i, s in zip(own, same)],
                              np.where(same[:, None], marks[[i + 1 for i in own]], 0).astype(np.uint16))
                held, mark = rows[last:], marks[last:]
        if held and not held[0][1]:
            yield out(held, mark, [""], np.zeros((1, SERIES), np.uint16))

    return _with_next(texts).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                             "edited_fingerprint string, near_edited double, near_next double")
