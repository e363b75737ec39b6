"""Hashes of the words of whole Arrow text columns, without a Python object per word.

Words are runs of bytes other than space and U+0009 to U+000D, with A-Z
lower-cased unless asked otherwise. All arithmetic is on unsigned 64-bit numbers that wrap around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from keyledger._workers import ship_by_value

ship_by_value(__name__)

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLOCK = 1 << 20  # bytes hashed at a time, which bounds the scratch arrays


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, punctuation: bytes = b"",
                fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in reading order, and the index of each row's first word.

    Bytes in ``punctuation`` separate words as white space does. Without
    ``fold_case``, words that differ in case differ in hash.
    """
    split = np.zeros(256, bool)
    split[list(b" \t\n\v\f\r" + punctuation)] = True
    lower = np.arange(256, dtype=np.uint8)
    if fold_case:
        lower[65:91] += 32
    inside = ~split[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    out = np.empty(len(start), np.uint64)
    value = mix(np.arange(1, 257, dtype=np.uint64))[lower]
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + BLOCK, side="right")))
        n = int(end[to - 1] - low)
        powers = np.full(n, BASE)
        powers[0] = 1
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value[data[low:low + n]] * np.cumprod(powers))))
        s, e = start[at:to] - low, end[at:to] - low
        powers[1:] = UNBASE
        out[at:to] = (total[e] - total[s]) * np.cumprod(powers)[s]
        at = to
    return mix(out), np.searchsorted(start, offsets)


def grams(words: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``i + step`` for every i where all of them exist."""
    n = len(words) - max(steps)
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, len(steps), np.uint64)
    for step in steps:
        h = (h + words[step:step + n]) * BASE
    return mix(h)


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose text holds about ``size`` bytes, or one long row."""
    lengths = np.diff(text_bytes(batch.column(column))[1])
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
