"""Encodes texts with a SentencePiece BPE model, and decodes them, giants in parallel.

The ids are those of the model's own merge order. A piece has its word-start
mark at the front only, so words are encoded one by one and common words once.

Documents above a size are cut into chunks for many tasks. Most cuts fall
between words, where the chunks do not depend on each other. A word without
such a place is cut anywhere, and solved as a max-plus scan: pieces are steps
of weight 0 if the merge order puts them side by side, else minus infinity,
and exactly one path through the word has weight 0. Each chunk yields the
matrix of weights from the pieces that may end before it to those that end in
it. The matrices are combined in order, which fixes the piece at every cut,
and then each chunk traces its own path back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger._workers import ship_by_value
from keyledger.llm import wordhash
from keyledger.llm.tables import saved

ship_by_value(__name__)

LONGEST = 16  # characters of the model's longest piece
CACHE = 400_000  # words a task remembers
ROWS = 500       # texts decoded at a time
MARK = "▁"


class Encoder:
    """The model inside one task, with what it has already worked out."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words: dict[str, list[int]] = {}
        self.beside: dict[tuple[str, str], bool] = {}
        self.mark = [self.model.piece_to_id(f"<0x{b:02X}>") for b in MARK.encode()]

    def inner(self, text: str) -> list[int]:
        """Ids of text that follows other text; a line break never merges, so it stands in for that."""
        return self.model.encode("\n" + text)[2:]

    def encode(self, text: str) -> list[int]:
        if MARK in text:  # the mark itself, when a text holds it, is written as bytes
            first, *rest = text.split(MARK)
            ids = self.encode(first)
            for part in rest:
                ids = ids + self.mark + self.inner(part)
            return ids
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return self.model.encode(text)
        ids: list[int] = []
        if text:
            for word in text.split(" "):
                known = self.words.get(word)
                if known is None:
                    if len(self.words) >= CACHE:
                        self.words.clear()
                    known = self.words[word] = self.model.encode(word)
                ids += known
        return ids

    def is_piece(self, text: str) -> bool:
        return len(text) == 1 or self.model.piece_to_id(text) != self.model.unk_id() and len(self.inner(text)) == 1

    def fits(self, a: str, b: str) -> bool:
        """Whether the merge order leaves these two pieces side by side."""
        if (a, b) not in self.beside:
            if len(self.beside) >= CACHE:
                self.beside.clear()
            self.beside[a, b] = not a or self.inner(a + b) == self.inner(a) + self.inner(b)
        return self.beside[a, b]

    def paths(self, before: str, own: str, start: int | None = None) -> dict[tuple[int, int], dict[int, tuple[int, int] | None]]:
        """For each (end, length) of a piece that ends in ``own``: the states it is reached from, with the piece before it.

        A state is a piece that may be the last to end before ``own``, written
        as 32 * distance from the cut + length; 0 is the start of the word.
        """
        text, cut = before + own, len(before)
        reached: dict[tuple[int, int], dict[int, tuple[int, int] | None]] = {}
        if not before:
            states = {0: (0, 0)}
        else:
            states = {32 * (cut - e) + n: (e, n) for e in range(max(1, cut - LONGEST + 1), cut + 1) for n in range(1, min(e, LONGEST) + 1)
                      if self.is_piece(text[e - n:e])}
        if start is not None:
            states = {start: states[start]}
        ending: dict[int, list[int]] = {}
        for end in range(cut + 1, len(text) + 1):
            for n in range(1, min(end, LONGEST) + 1):
                piece, at = text[end - n:end], end - n
                if not self.is_piece(piece):
                    continue
                found = {s: None for s, (e, m) in states.items() if e == at and self.fits(text[e - m:e], piece)}
                for m in ending.get(at, ()):
                    if self.fits(text[at - m:at], piece):
                        found.update(dict.fromkeys(reached[at, m], (at, m)))
                if found:
                    reached[end, n] = found
                    ending.setdefault(end, []).append(n)
        return reached

    def trace(self, before: str, own: str, start: int, stop: int) -> list[int]:
        """Ids of the pieces after state ``start`` up to the one that ``stop`` names."""
        text, reached = before + own, self.paths(before, own, start)
        at: tuple[int, int] | None = (len(text) - stop // 32, stop % 32)
        pieces = []
        while at is not None:
            pieces.append(text[at[0] - at[1]:at[0]])
            at = reached[at][start]
        return [i for piece in reversed(pieces) for i in self.inner(piece)]


def chunks(text: str, size: int) -> Iterator[tuple[int, str, str]]:
    """(word, before, own) of each chunk; word is -1 for chunks that end between words.

    Chunks of one long word share its number, and carry the characters before them.
    """
    at, word = 0, 0
    while at < len(text):
        # A cut lies before a single space; the space is the next chunk's word-start mark.
        cut = at + size
        while 0 <= (cut := text.find(" ", cut)) and (text[cut - 1] == " " or text[cut + 1:cut + 2] in (" ", "")):
            cut += 1
        if cut < 0:
            cut = len(text)
        if cut - at <= 2 * size:
            yield -1, "", text[at:cut]
        else:
            space = text.rfind(" ", at, at + size)
            if space > at and text[space - 1] != " " and text[space + 1] != " ":
                yield -1, "", text[at:space]
                at = space + 1
            long = MARK + text[at:cut].replace(" ", MARK)
            for a in range(0, len(long), size):
                yield word, long[max(0, a - 2 * LONGEST):a], long[a:a + size]
            word += 1
        at = cut + 1


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                word, before, own = zip(*chunks(text, size))
                yield pa.record_batch([pa.array([row] * len(own), pa.int64()), pa.array(range(len(own)), pa.int32()), pa.array(word, pa.int32()),
                                       pa.array(before, pa.string()), pa.array(own, pa.string())], ["row", "part", "word", "before", "own"])
    return run


def _matrices(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for r in batch.to_pylist():
                end = len(r["before"]) + len(r["own"])
                reached = encoder.paths(r["before"], r["own"])
                cells = [(32 * (end - e) + n, s) for (e, n), states in reached.items() if end - e < LONGEST for s in states]
                to, start = zip(*cells)
                yield pa.record_batch([pa.array([r[c]] * len(cells), t) for c, t in (("row", pa.int64()), ("word", pa.int32()), ("part", pa.int32()))]
                                      + [pa.array(start, pa.int32()), pa.array(to, pa.int32())], ["row", "word", "part", "start", "stop"])
    return run


def _combined(rows: pa.Table) -> pa.Table:
    """The one path of weight 0 through the matrices of a word: its state at every cut."""
    steps: dict[int, list[tuple[int, int]]] = {}
    for part, start, stop in zip(*(rows[c].to_pylist() for c in ("part", "start", "stop"))):
        steps.setdefault(part, []).append((start, stop))
    parts, open_states, seen = sorted(steps), {0}, []
    for part in parts:
        seen.append({stop: start for start, stop in steps[part] if start in open_states})
        open_states = set(seen[-1])
    state = next(s for s in open_states if s < 32)  # the last piece ends with the word
    out = []
    for part, back in zip(reversed(parts), reversed(seen)):
        out.append((part, back[state], state))
        state = back[state]
    part, start, stop = zip(*out)
    return pa.table({"row": pa.array([rows["row"][0].as_py()] * len(out), pa.int64()), "part": pa.array(part, pa.int32()),
                     "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32())})


def _encoded(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for whole in batches:
            for batch in wordhash.slices(whole, "text"):
                ids = [None if t is None else encoder.encode(t) for t in batch.column("text").to_pylist()]
                yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return run


def _traced(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            ids = [encoder.encode(r["own"]) if r["word"] < 0 else encoder.trace(r["before"], r["own"], r["start"], r["stop"]) for r in batch.to_pylist()]
            yield pa.record_batch([batch.column("row"), batch.column("part"), pa.array(ids, pa.list_(pa.int32()))], ["row", "part", "ids"])
    return run


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 1 << 17) -> DataFrame:
    """``doc_id, ids`` for every row: the piece ids of the whole text.

    ``model`` is the content of a SentencePiece BPE model file. Texts above
    ``chunk_chars`` characters are encoded in chunks by many tasks, with the
    same ids. A null text has null ids, an empty one an empty list. Repeated
    rows and null ids each keep their row; other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    giant = (F.length("text") > chunk_chars) & ~F.contains("text", F.lit(MARK))
    direct = docs.where(~F.coalesce(giant, F.lit(False))).mapInArrow(_encoded(model), schema)
    giants = saved(docs.where(giant).withColumn("row", F.monotonically_increasing_id()), "subword-giants")
    if giants.isEmpty():
        return direct
    parts = saved(giants.select("row", "text").mapInArrow(_cut(chunk_chars), "row long, part int, word int, before string, own string"), "subword-chunks")
    spread = parts.repartition("row", "part")
    states = spread.where("word >= 0").mapInArrow(_matrices(model), "row long, word int, part int, start int, stop int") \
        .groupBy("row", "word").applyInArrow(_combined, "row long, part int, start int, stop int")
    ids = spread.join(states, ["row", "part"], "left").mapInArrow(_traced(model), "row long, part int, ids array<int>")
    whole = ids.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda p: p.ids)).alias("ids"))
    return direct.union(giants.select("row", "doc_id").join(whole, "row").select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of each row's ids; null ids give null."""
    encoded = encoded.drop("decoded")
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Encoder(model).model
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                column = batch.column(ids_col)
                ends, ids = np.cumsum(column.value_lengths().fill_null(0).to_numpy(False)), column.flatten().to_numpy(False)
                texts = [decoder.decode(part.tolist()) if len(part) else "" for part in np.split(ids, ends[:-1])]
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.string(), mask=column.is_null().to_numpy(False))], [*names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
