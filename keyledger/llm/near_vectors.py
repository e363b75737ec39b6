"""Near-duplicate vectors: groups linked by a cosine of 0.9 or more.

Vectors are filed under spherical caps. A filter direction is a product code: one
codeword for each half of a randomly turned space, so a few hundred codewords
name tens of thousands of directions, and the directions nearest to a vector
follow from the nearest codewords of its halves. Each vector is filed under those
it exceeds the rest for, ``NEAREST`` in each of ``CODES`` codes. Two vectors with
a cosine of 0.9 share one almost surely. The number of directions grows with the
table, so the caps stay equally full.

Caps receive one byte per component. That settles nearly all pairs; members with
a pair too close to the threshold are compared again in full. A cap returns the
trees that its links form, one row per member at most, and never its pairs.

Since every link lies within a component, links are counted there, from whole
vectors, whether or not a cap showed them. Large caps and components are cut
into blocks, and each pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value
from keyledger.llm.components import components
from keyledger.llm.tables import saved
from keyledger.llm.vectors import matrix, usable, width

ship_by_value(__name__)

CODES = 4
NEAREST = 3       # directions of each code that a vector is filed under
FULL = 1024       # vectors under a direction, on average
BLOCK = 2048      # members of a cap or component that are compared as one block
PIECE = 1 << 15   # rows that one call of Python works on, on average


def _units(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1)[:, None]


def codebooks(count: int, dims: int, nearest: int = NEAREST) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codewords of both halves for each code, turned back into the vectors' own space."""
    words, half = max(4, int(np.ceil(np.sqrt(count * nearest / FULL)))), -(-dims // 2)
    draw, codes = np.random.default_rng(11), []
    for _ in range(CODES):
        turn = np.linalg.qr(draw.normal(size=(dims, dims)))[0]
        codes.append(tuple(_units(draw.normal(size=(words, len(part)))) @ part for part in (turn[:half], turn[half:]) if len(part)))
    return codes


def nearest_filters(x: np.ndarray, codes: list, nearest: int = NEAREST) -> np.ndarray:
    """Numbers of the directions that each unit vector exceeds most, ``nearest`` for every code."""
    found = []
    for k, halves in enumerate(codes):
        number, total = np.full((len(x), 1), k), np.zeros((len(x), 1))
        for words in halves:
            score = x @ words.T
            best = np.argpartition(-score, nearest - 1, axis=1)[:, :nearest]
            number = (number[:, :, None] * len(words) + best[:, None, :]).reshape(len(x), -1)
            total = (total[:, :, None] + np.take_along_axis(score, best, 1)[:, None, :]).reshape(len(x), -1)
        first = np.argsort(-total, axis=1, kind="stable")[:, :nearest]
        found.append(np.take_along_axis(number, first, 1))
    return np.concatenate(found, 1)


def _filed(codes, dims: int, nearest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _units(matrix(batch.column("vector"), dims))
            step = np.abs(unit).max(1, initial=0) / 127
            short = np.concatenate([step.astype(np.float32)[:, None].view(np.uint8).reshape(len(unit), 4),
                                    np.rint(unit / step[:, None]).astype(np.int8).view(np.uint8)], 1)
            caps = nearest_filters(unit, codes.value, nearest)
            yield pa.record_batch([
                batch.column("id"), pa.array([s.tobytes() for s in short], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(caps) + 1) * caps.shape[1], pa.int32()), pa.array(caps.ravel()))],
                ["id", "short", "caps"])
    return run


def _trees(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric link matrix is joined to."""
    root = np.arange(len(linked))
    open_ = linked.sum(1) > linked.diagonal()
    for i in np.flatnonzero(open_):
        if open_[i]:
            reached = edge = np.arange(len(linked)) == i
            while edge.any():
                edge = linked[edge].any(0) & ~reached
                reached = reached | edge
            root[reached] = i
            open_[reached] = False
    return root


def _pieces(rows: pa.Table) -> Iterator[pa.Table]:
    """The cells of one call: the members that are compared with each other."""
    rows = rows.combine_chunks().sort_by("cell")
    cut = np.flatnonzero(np.diff(rows["cell"].to_numpy())) + 1
    for a, b in zip([0, *cut], [*cut, len(rows)]):
        if b - a > 1:
            yield rows.slice(a, b - a)


def _linked_short(least: float) -> Callable[[pa.Table], pa.Table]:
    """Trees of sure links as (a, b), and members with an open pair as (a, cell)."""
    def run(rows: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        for part in _pieces(rows):
            ids, raw = part["id"].to_numpy(), np.frombuffer(b"".join(part["short"].to_pylist()), np.uint8).reshape(len(part), -1)
            step = raw[:, :4].copy().view(np.float32)
            x = raw[:, 4:].view(np.int8) * step
            off = step[:, 0] * np.float32(np.sqrt(x.shape[1]) * 0.5001) + np.float32(1e-5)  # furthest that rounding can turn a vector
            score, room = x @ x.T, off[:, None] + off + off[:, None] * off
            root = _trees(score - room >= least)
            joined = np.flatnonzero(root != np.arange(len(ids)))
            out.append(np.stack([ids[joined], ids[root[joined]], np.zeros(len(joined), np.int64)]))
            unsure = ((score + room >= least) & (root[:, None] != root)).any(1)
            if unsure.any():
                unsure = ids[unsure]
                out.append(np.stack([unsure, unsure, np.full(len(unsure), part["cell"][0].as_py())]))
        a, b, cell = np.concatenate(out, 1)
        return pa.table({"a": a, "b": b, "cell": cell})
    return run


def _linked_whole(least: float, dims: int) -> Callable[[pa.Table], pa.Table]:
    """Trees of links between whole vectors."""
    def run(rows: pa.Table) -> pa.Table:
        out = [np.zeros((2, 0), np.int64)]
        for part in _pieces(rows):
            ids, x = part["id"].to_numpy(), _units(matrix(part["vector"].combine_chunks(), dims))
            root = _trees(x @ x.T >= least)
            joined = np.flatnonzero(root != np.arange(len(ids)))
            out.append(np.stack([ids[joined], ids[root[joined]]]))
        a, b = np.concatenate(out, 1)
        return pa.table({"a": a, "b": b})
    return run


def _counted(least: float, dims: int) -> Callable[[pa.Table], pa.Table]:
    """How many vectors each member links with inside its cell, copies included."""
    def run(rows: pa.Table) -> pa.Table:
        out = [np.zeros((2, 0), np.int64)]
        for part in _pieces(rows):
            ids, x = part["id"].to_numpy(), _units(matrix(part["vector"].combine_chunks(), dims))
            side, copies = part["side"].to_numpy(), part["copies"].to_numpy()
            apart = (side[:, None] != side) if side.any() else ~np.eye(len(ids), dtype=bool)
            out.append(np.stack([ids, ((x @ x.T >= least) & apart) @ copies]))
        ids, links = np.concatenate(out, 1)
        return pa.table({"id": ids, "links": links})
    return run


def _dealt(items: DataFrame, key: str, rows: int, name: str) -> DataFrame:
    """``items`` with the cell and the call of Python that each copy of them goes to.

    A key with up to ``BLOCK`` members is one cell. A larger one is cut into
    blocks, and each pair of blocks is a cell whose ``side`` tells them apart.
    """
    large = saved(items.groupBy(key).count().where(F.col("count") > BLOCK), name)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = items.join(large, key, "left").withColumn("blocks", blocks).drop("count")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    calls = max(-(-rows // PIECE), 2 * int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return dealt.withColumn("cell", cell).withColumn("side", (F.col("block") < F.col("other")).cast("int") - (
        F.col("block") > F.col("other")).cast("int")).withColumn("call", F.pmod("cell", F.lit(calls)).cast("int"))


def link_near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      least: float = 0.9, nearest: int = NEAREST) -> DataFrame:
    """Each vector's links, vectors with a cosine of ``least`` or more, and the group they form.

    Returns one row per row of ``rows``: its id (under the name of ``id_col``),
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable by links, its own included) and ``kept`` (whether that is the
    row itself). A vector that is null or zero, or holds a component that is null
    or not finite, links with nothing. Vectors of different lengths are compared
    as if the shorter ended in zeros. Equal vectors are compared once.

    Ids must be distinct whole numbers; a row with a null id stays, without links
    and with a null component. Other columns are not read. An empty table gives
    an empty result. No link between a cosine below ``least`` is ever made; one at
    the threshold is found with a chance of 0.94 or more up to fifty million
    rows, and a larger ``nearest`` raises it.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    digest = [F.xxhash64("vector").alias("h"), F.hash("vector").alias("g")]
    classes = saved(good.select("id", *digest).groupBy("h", "g").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "near-vector-classes")
    single = good.join(classes.select(F.col("first").alias("id"), "copies"), "id")
    dims, count = width(rows, "vector"), classes.count()
    codes = spark.sparkContext.broadcast(codebooks(count, dims, nearest))
    filed = single.select("id", "vector").mapInArrow(_filed(codes, dims, nearest), "id long, short binary, caps array<long>")
    filed = saved(filed, "near-vector-filters")
    members = _dealt(filed.select("id", "short", F.explode("caps").alias("cap")), "cap", count * CODES * nearest, "near-vector-caps")
    found = saved(members.select("call", "cell", "id", "short").groupBy("call").applyInArrow(
        _linked_short(least), "a long, b long, cell long"), "near-vector-trees")
    unsure = found.where("a = b").select(F.col("a").alias("id"), "cell").join(single, "id")
    more = unsure.withColumn("call", F.pmod("cell", F.lit(1024))).select("call", "cell", "id", "vector").groupBy("call").applyInArrow(
        _linked_whole(least, dims), "a long, b long")
    group = saved(components(found.where("a != b").select("a", "b").union(more)), "near-vector-groups")

    linked = _dealt(group.withColumnRenamed("node", "id"), "component", count, "near-vector-large").join(single, "id")
    links = linked.select("call", "cell", "side", "id", "vector", "copies").groupBy("call").applyInArrow(
        _counted(least, dims), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    by_class = classes.join(links.withColumnRenamed("id", "first"), "first", "left").join(
        group.withColumnRenamed("node", "first"), "first", "left").select(
        "h", "g", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
    own = good.select("id", *digest).join(by_class, ["h", "g"]).select("id", "links", "component")
    return rows.select("id").join(own, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"))
