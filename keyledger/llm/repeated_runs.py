"""Passages that repeat the same few words over and over within one document.

A run is a stretch of words with a smallest period: words that far apart are
identical. It has to go round at least ``TURNS`` times and hold at least
``SHORTEST`` words, and it is taken as long as the period holds.

Every word of such a run occurs at least ``TURNS`` times in it. So words that
are rarer than that within their segment cannot be part of one and split the
segment there; the pieces are counted and split again until nothing changes.
Most prose falls apart at once. What survives is scanned for lags: in a run of
period q, a group of q or more words next occurs exactly q words later, and at
no place outside the run does it go on to do so. Groups of 1, 2, 4, ... words
therefore show every run as a stretch of equal distances, and a segment of n
words takes n log n steps whatever its periods are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value
from keyledger.llm import wordhash

ship_by_value(__name__)

TURNS = 4
SHORTEST = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _surviving(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that splitting leaves, and the segment of each."""
    at, segment = np.arange(len(words)), row
    while len(at):
        _, which, count = np.unique(wordhash.mix(words[at] + segment.astype(np.uint64) * wordhash.BASE),
                                    return_inverse=True, return_counts=True)
        often = count[which] >= TURNS
        whole = often.all()
        at, segment = at[often], segment[often]
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(segment) != 0)) + 1
        length = np.diff(np.concatenate(([0], cut, [len(at)])))
        long = length >= SHORTEST
        whole &= long.all()
        at, segment = at[np.repeat(long, length)], np.repeat(np.arange(long.sum()), length[long])
        if whole:
            break
    return at, segment


def find_runs(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, by start and period, of words that carry their text's number."""
    at, segment = _surviving(words, row)
    found = [np.zeros((0, 3), np.int64)]
    group, size = wordhash.mix(words[at] + segment.astype(np.uint64) * wordhash.BASE), 1
    while len(at):
        order = np.argsort(group, kind="stable")
        follows = np.flatnonzero(group[order[1:]] == group[order[:-1]])
        lag = np.zeros(len(at), np.int64)
        lag[order[follows]] = at[order[follows + 1]] - at[order[follows]]
        lag[(lag > size) | (2 * lag <= size)] = 0  # other sizes of group show those
        edge = np.flatnonzero(np.concatenate(([True], (np.diff(lag) != 0) | (np.diff(at) != 1) | (np.diff(segment) != 0))))
        period = lag[edge]
        length = np.diff(np.append(edge, len(at))) + size + period - 1
        good = (period > 0) & (length >= np.maximum(SHORTEST, TURNS * period))
        found.append(np.stack([at[edge[good]], length[good], period[good]], 1))
        # Groups twice as long, where the segment has room for them and for a run of their periods.
        room = np.bincount(segment)[segment] + size - 1 >= TURNS * (size + 1)
        both = np.flatnonzero(room[:-size] & (segment[size:] == segment[:-size])) if len(at) > size else at[:0]
        at, segment, group = at[both], segment[both], wordhash.mix(group[both] * wordhash.BASE + group[both + size])
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in wordhash.slices(batch, "text"):
            data, offsets = wordhash.text_bytes(part.column("text"))
            hashes, first = wordhash.word_hashes(data, offsets, fold_case=False)
            runs = find_runs(hashes, np.repeat(np.arange(len(part)), np.diff(first)))
            again = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(again, runs[:, 0] + runs[:, 2], 1)
            np.add.at(again, runs[:, 0] + runs[:, 1], -1)
            keep = np.cumsum(again)[:-1] == 0
            ends = np.searchsorted(runs[:, 0], first)
            raw, texts = data.tobytes(), []
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                words = raw[offsets[i]:offsets[i + 1]].split()
                if ends[i] < ends[i + 1]:
                    words = [words[k] for k in np.flatnonzero(keep[a:b])]
                texts.append(b" ".join(words))
            start = runs[:, 0] - np.repeat(first[:-1], np.diff(ends))
            structs = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUN))
            yield pa.record_batch([part.column("id"), pa.array(np.diff(first), pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                                   pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's runs of repeated words, and its text with one turn of each.

    Returns, per row of ``docs``: ``doc_id`` (under the name of ``id_col``),
    ``n_words``, ``runs`` (start, length and period in words, by start and
    period; starts count from 0) and ``collapsed``, the words that no run
    repeats, joined by single spaces. Words are parted by space and U+0009 to
    U+000D and compared exactly. Null, empty and blank texts have no words and
    an empty ``collapsed``. Rows are independent: repeated ids stay repeated,
    other columns are not read, and an empty table gives an empty result. A
    text is worked on in one task, which needs some 30 times its size.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.mapInArrow(_collapsed, schema).withColumnRenamed("id", id_col)
