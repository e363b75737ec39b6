"""Event-time windows: tumbling, hopping and long sliding windows.

All windows are aligned to the Unix epoch and half-open, [start, end).

Hopping windows with few overlaps (an order in 4 windows of 1 day every 6 h)
are formed by exploding each row into the window starts that hold it, then
aggregating.

Long sliding windows (1 h every 5 s: 720 windows per order) are formed from
panes: rows are aggregated into hop-sized panes per key. A pane enters
the windows at one start and leaves them at a later one, so running sums over
these events give spans of window starts with equal totals, and a span is
copied into its windows only at the very end. The running sums are taken per
block of window starts, which spreads a hot key over many tasks. Orders are
shuffled once, to each block that they reach; the longer the blocks, the fewer
copies that takes.

Ranks are found on the spans too: a block's spans are sorted once, and each
counts the ones before it in each of its windows. The windows' rows, which are
hundreds of times the orders, are neither sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger._workers import ship_by_value
from keyledger.operators.enrich import MONEY, exact_amount

ship_by_value(__name__)

LONG_BLOCK = 6  # length of a block of window starts, in windows, where nothing is ranked in it


def _ms(c) -> Column:
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)


def window_bounds(start_ms: Column, size_ms: int) -> list[Column]:
    return [F.timestamp_millis(start_ms).alias("window_start"),
            F.timestamp_millis(start_ms + F.lit(size_ms)).alias("window_end")]


def tumbling_start(ts, size_ms: int) -> Column:
    """Start (epoch ms) of the tumbling window holding ``ts``."""
    ms = _ms(ts)
    return F.floor(ms / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)


def hopping_starts(ts, size_ms: int, hop_ms: int) -> Column:
    """Array of the starts (epoch ms) of all hopping windows holding ``ts``."""
    if size_ms % hop_ms:
        raise ValueError("window size must be a multiple of the hop")
    last = F.floor(_ms(ts) / F.lit(hop_ms)).cast("bigint") * F.lit(hop_ms)
    return F.sequence(last - F.lit(size_ms - hop_ms), last, F.lit(hop_ms).cast("bigint"))


def _totals() -> list[Column]:
    """Exact amount, quantity, count and latest order of a group of orders."""
    # Structs compare field by field, so the greatest is the latest order
    # whatever the size of its time, partition and offset.
    last = F.max(F.struct(F.unix_micros("ts").alias("us"), F.col("partition").alias("p"), F.col("offset").alias("o"),
                          F.col("quantity").alias("q"), F.col("item_price").alias("price")))
    return [F.sum(exact_amount()).alias("exact"), F.sum("quantity").cast("bigint").alias("qty"), F.count(F.lit(1)).alias("orders"),
            last.alias("last")]


def _amount() -> Column:
    """Amount of a group of orders as a double, from its :func:`_totals`."""
    beyond = F.col("last.price").try_cast(MONEY).isNull()
    return F.when(beyond, F.col("qty") * F.col("last.price")).otherwise(F.col("exact").cast("double"))


def _spans(orders: DataFrame, group: list[str], rest: list[str], size_ms: int, hop_ms: int, block_ms: int) -> DataFrame:
    """Spans of window starts, ``_from`` to ``_to``, over which a key's orders in the window are the same.

    The result is laid out by ``group`` and ``_block``, blocks being ``block_ms`` long.
    """
    block, hop = block_ms, F.lit(hop_ms).cast("bigint")
    earliest = F.col("pane") - F.lit(size_ms - hop_ms)
    reached = F.sequence(F.floor(earliest / F.lit(block)), F.floor(F.col("pane") / F.lit(block)))
    # Later steps multiply the rows, so adaptive execution must not merge
    # these small partitions: an explicit count keeps the work spread out.
    n = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = orders.select(*group, *rest, "ts", "partition", "offset", "quantity", "item_price", tumbling_start("ts", hop_ms).alias("pane"))
    panes = (rows.withColumn("_block", F.explode(reached)).repartition(n, *group, "_block")
                 .groupBy(*group, "_block", *rest, "pane").agg(*_totals()))
    start, leaves = F.col("_block") * F.lit(block), F.col("pane") + hop
    enter = F.struct(F.greatest(earliest, start).alias("_from"), "exact", "qty", "orders", "last")
    leave = F.struct(leaves.alias("_from"), (-F.col("exact")).alias("exact"), (-F.col("qty")).alias("qty"),
                     (-F.col("orders")).alias("orders"), F.lit(None).cast(panes.schema["last"].dataType).alias("last"))
    events = panes.select(*group, "_block", *rest, F.inline(
        F.when(leaves < start + F.lit(block), F.array(enter, leave)).otherwise(F.array(enter))))
    key = [*group, "_block", *rest]
    events = events.groupBy(*key, "_from").agg(*(F.sum(c).alias(c) for c in ("exact", "qty", "orders")), F.max("last").alias("last"))
    in_order = Window.partitionBy(*key).orderBy("_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The pane that entered last leaves last, so the latest order so far is in every window that has one.
    return events.select(
        *key, "_from", (F.coalesce(F.lead("_from").over(in_order), start + F.lit(block)) - hop).alias("_to"),
        *(F.sum(c).over(so_far).alias(c) for c in ("exact", "qty", "orders")), F.max("last").over(so_far).alias("last")) \
        .where("orders > 0")


def usual_method(size_ms: int, hop_ms: int) -> str:
    """How windows are formed unless the caller says otherwise."""
    return "panes" if size_ms // hop_ms > 16 else "explode"


def sliding_sales(orders: DataFrame, keys: list[str], size_ms: int, hop_ms: int,
                  method: str = "auto") -> DataFrame:
    """Per key and sliding window: exact amount, quantity, count and latest order.

    ``orders`` has ``keys`` and ts, quantity, item_price, partition, offset.
    Returns ``keys``, window_ms, amount (a double), exact (the same as a
    decimal, for exact ties), qty, orders, last_us (latest order's ts in microseconds), last_qty,
    last_partition, last_offset and price (the latest order's unit price).
    The latest order is the one with the greatest (ts, partition, offset). If its
    price is too large for an exact decimal, it counts for the key's whole quantity.

    ``method`` is 'explode' (copy each row into its windows, then
    aggregate), 'panes' (running sums over panes) or 'auto' (panes when a
    row falls in more than 16 windows).
    """
    if size_ms % hop_ms:
        raise ValueError("window size must be a multiple of the hop")
    if method == "auto":
        method = usual_method(size_ms, hop_ms)
    if method == "explode":
        copies = orders.withColumn("window_ms", F.explode(hopping_starts("ts", size_ms, hop_ms)))
        out, starts = copies.groupBy(*keys, "window_ms").agg(*_totals()), F.col("window_ms")
    else:
        out = _spans(orders, keys, [], size_ms, hop_ms, LONG_BLOCK * size_ms)
        starts = F.explode(F.sequence("_from", "_to", F.lit(hop_ms).cast("bigint"))).alias("window_ms")
    return out.select(*keys, _amount().alias("amount"), "exact", "qty", "orders", F.col("last.us").alias("last_us"),
                      F.col("last.q").alias("last_qty"), F.col("last.p").alias("last_partition"),
                      F.col("last.o").alias("last_offset"), F.col("last.price").alias("price"), starts)


def _rank_spans(hop_ms: int, block_ms: int) -> Callable[[pa.Table], pa.Table]:
    """For a block's spans, the rank of each in every window that it covers."""
    def ranks(spans: pa.Table) -> pa.Table:
        spans = spans.sort_by("_place")
        first = (spans["_from"].to_numpy() % block_ms) // hop_ms
        upto = (spans["_to"].to_numpy() % block_ms) // hop_ms + 1
        before, found = np.zeros(block_ms // hop_ms, np.int32), np.empty((upto - first).sum(), np.int32)
        ends = np.concatenate(([0], np.cumsum(upto - first))).astype(np.int32)
        for a, b, at, end in zip(first.tolist(), upto.tolist(), ends[:-1].tolist(), ends[1:].tolist()):
            before[a:b] += 1
            found[at:end] = before[a:b]
        return spans.append_column("_ranks", pa.ListArray.from_arrays(pa.array(ends), pa.array(found)))

    return ranks


def ranked_spans(orders: DataFrame, group: str, name: str, size_ms: int, hop_ms: int,
                 revised: DataFrame | None = None) -> DataFrame:
    """Spans of window starts, ``_from`` to ``_to``, with the rank in each of their windows as ``_ranks``.

    Ranks go by amount, greatest first, then by name. One task holds the
    spans of a group over the window starts of one window's length. With
    ``revised`` (see :func:`revised_windows`) only the blocks it names are ranked, and keep its columns.
    """
    place = Window.partitionBy(group, "_block").orderBy(F.desc("amount"), F.desc("exact"), name)
    spans = _spans(orders, [group], [name], size_ms, hop_ms, size_ms).select(
        group, name, "_block", "_from", "_to", _amount().alias("amount"), "exact", "qty", F.col("last.us").alias("last_us"),
        F.col("last.q").alias("last_qty"), F.col("last.price").alias("price"))
    if revised is not None:
        spans = spans.join(revised, [group, "_block"])
    spans = spans.withColumn("_place", F.row_number().over(place))
    schema = T.StructType(spans.schema.fields + [T.StructField("_ranks", T.ArrayType(T.IntegerType()))])
    return spans.groupBy(group, "_block").applyInArrow(_rank_spans(hop_ms, size_ms), schema).drop("_place")


def span_rows(ranked: DataFrame, hop_ms: int) -> DataFrame:
    """One row for each window of the spans of :func:`ranked_spans`."""
    rows = ranked.select("*", F.posexplode("_ranks").alias("_at", "rank"))
    return rows.withColumn("window_ms", F.col("_from") + F.col("_at") * F.lit(hop_ms).cast("bigint")).drop(
        "_block", "_from", "_to", "_ranks", "_at")


def sliding_ranking(orders: DataFrame, group: str, name: str, size_ms: int, hop_ms: int) -> DataFrame:
    """The rows of :func:`sliding_sales` per ``group`` and ``name``, with ``rank`` in their group and window."""
    return span_rows(ranked_spans(orders, group, name, size_ms, hop_ms), hop_ms)


def revised_windows(new: DataFrame, group: str, size_ms: int, hop_ms: int) -> DataFrame:
    """Per group and block of one window's length, the window starts that hold new orders.

    An order is in as many windows as a block has starts. So it revises a
    block's starts up to some point (``_upto``), or from some point on (``_since``).
    """
    rows = new.select(group, tumbling_start("ts", hop_ms).alias("_pane"))
    earliest, nothing = F.col("_pane") - F.lit(size_ms - hop_ms), F.lit(None).cast("bigint")
    ends = rows.select(group, F.inline(F.array(
        F.struct(F.floor(F.col("_pane") / F.lit(size_ms)).alias("_block"), F.col("_pane").alias("_upto"), nothing.alias("_since")),
        F.struct(F.floor(earliest / F.lit(size_ms)).alias("_block"), nothing.alias("_upto"), earliest.alias("_since")))))
    start = F.col("_block") * F.lit(size_ms)
    return ends.groupBy(group, "_block").agg(F.max("_upto").alias("_upto"), F.min("_since").alias("_since")).select(
        group, "_block", F.coalesce("_upto", start - F.lit(hop_ms)).alias("_upto"),
        F.coalesce("_since", start + F.lit(size_ms)).alias("_since"))


def revised_parts(ranked: DataFrame, hop_ms: int) -> DataFrame:
    """The spans of :func:`ranked_spans` cut to the windows that are revised."""
    def part(first: Column, last: Column) -> Column:
        return F.struct(first.alias("_first"), last.alias("_last"))

    start, end = F.col("_from"), F.col("_to")
    parts = F.when(F.col("_since") <= F.col("_upto") + F.lit(hop_ms), F.array(part(start, end))).otherwise(
        F.array(part(start, F.least(end, "_upto")), part(F.greatest(start, "_since"), end)))
    cut = ranked.select("*", F.inline(parts)).where("_first <= _last")

    def hops(ms: Column) -> Column:
        return (ms / F.lit(hop_ms)).cast("int")

    ranks = F.slice("_ranks", hops(F.col("_first") - start) + 1, hops(F.col("_last") - F.col("_first")) + 1)
    return cut.withColumns({"_ranks": ranks, "_from": F.col("_first"), "_to": F.col("_last")}).drop("_first", "_last")
