"""Stock levels replayed over each item's orders, with a refill whenever stock runs low.

Whether an order causes a refill depends on all refills before it, so this is
a fold over the item's orders, yet no task ever sees a whole item:

- With the units sold so far summed up, stock runs low at the first order that
  brings the sum ``full - low`` or more above its value at the last refill. So
  a refill always falls on an order that lifts the sum to a new high. Returns
  lower the sum and drop out.
- New highs are whole numbers that rise, so a chunk of ``chunk_units`` units
  holds at most that many orders, however popular the item is.
- All that a chunk must know of its past is the sum at which the next refill
  is due, which lies at most ``full - low`` above the chunk's start. So a chunk
  is a small table from each such sum to the one it leaves behind. Tables of
  neighbours combine into one of the same form, level by level, and the way
  back down tells each chunk where its first refill is due.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value
from keyledger.operators.prefix import prefix_scan

ship_by_value(__name__)

FAN_IN = 4096  # tables that one task combines
HOUR = "floor(unix_seconds(ts) / 3600)"


def new_highs(orders: DataFrame, hour: str = HOUR) -> DataFrame:
    """Orders that lift the units sold of their item to a new high, with that sum as ``sold``."""
    o = orders.filter("item_name is not null").select(
        "item_name", "ts", "partition", "offset", F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"), F.expr(hour).alias("hour"))
    sums = prefix_scan(o, "item_name", ["ts", "partition", "offset"], F.col("hour"),
                       [("earlier", "sum", "quantity"), ("before", "peak", "earlier")], inclusive=False, small_chunks=True)
    highs = sums.withColumn("sold", F.coalesce("earlier", F.lit(0)) + F.col("quantity"))
    return highs.filter(F.col("sold") > F.greatest(F.coalesce("before", F.lit(0)), F.lit(0))).select("item_name", "ts", "partition", "offset", "sold")


def _follow(sold: np.ndarray, due: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the next refill is due after a chunk, and its refills, for each sum at which the first is due."""
    due, refills = due.copy(), np.zeros(len(due), np.int64)
    while (hit := np.searchsorted(sold, due)).min() < len(sold):
        inside = hit < len(sold)
        due[inside] = sold[hit[inside]] + gap
        refills += inside
    return due, refills


def _through(tables: pd.DataFrame, due: np.ndarray, refills: np.ndarray):
    """(chunk, due, refills) as each chunk finds them, in order, and at last as the final one leaves them (chunk None)."""
    tables = tables.sort_values(["chunk", "upto"])
    chunks, first = np.unique(tables["chunk"].to_numpy(), return_index=True)
    columns = [np.split(tables[c].to_numpy(), first[1:]) for c in ("upto", "due", "refills")]
    for chunk, upto, after, added in zip(chunks, *columns):
        yield chunk, due, refills
        hit = np.searchsorted(upto, due)
        inside, hit = hit < len(upto), np.minimum(hit, len(upto) - 1)
        due, refills = np.where(inside, after[hit], due), refills + np.where(inside, added[hit], 0)
    yield None, due, refills


def _table(item: str, chunk: int, start: np.ndarray, due: np.ndarray, refills: np.ndarray) -> pd.DataFrame:
    """One row for each run of starts that end alike; starts that meet no refill are left out."""
    ends = np.append((due[1:] != due[:-1]) | (refills[1:] != refills[:-1]), True) & (refills > 0)
    return pd.DataFrame({"item_name": item, "chunk": chunk, "upto": start[ends], "due": due[ends], "refills": refills[ends]})


def restocks(orders: DataFrame, full: int = 500, low: int = 100, chunk_units: int = 1 << 18, fan_in: int = FAN_IN,
             hour: str = HOUR) -> DataFrame:
    """Every refill of every item: the order that caused it, the stock it left and the units refilled.

    Each item starts with ``full`` units. Its orders are taken in order of
    ``ts``, ``partition`` and ``offset``; a negative quantity is a return. If an
    order leaves ``low`` units or fewer, stock is set to ``full`` before the
    next one. Orders without an item are left out, and a missing quantity
    counts as 0. ``hour`` gives the hour of ``ts``; if it is a column by which, and by
    item, the orders are already laid out, they are not shuffled for it again.
    """
    gap = full - low
    highs = new_highs(orders, hour).withColumn("chunk", F.floor(F.col("sold") / chunk_units)).checkpoint()
    schema = "item_name string, chunk long, upto long, due long, refills long"

    def summarise(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        start = np.arange(gap + 1) + int(key[1]) * chunk_units
        return _table(*key, start, *_follow(np.sort(rows["sold"].to_numpy()), start, gap))

    levels = [highs.select("item_name", "chunk", "sold").groupBy("item_name", "chunk").applyInPandas(summarise, schema).checkpoint()]
    last, units = levels[0].agg(F.max("chunk")).first()[0] or 0, chunk_units
    while last >= fan_in:
        def combine(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            start = np.arange(gap + 1) + int(rows["chunk"].min()) * units  # the level is computed before ``units`` changes
            *_, (_, due, refills) = _through(rows, start, np.zeros(gap + 1, np.int64))
            return _table(*key, start, due, refills)

        parent = F.floor(F.col("chunk") / fan_in).alias("parent")
        levels.append(levels[-1].groupBy("item_name", parent).applyInPandas(combine, schema).checkpoint())
        last, units = last // fan_in, units * fan_in

    def hand_down(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = _through(rows, rows["first_due"].to_numpy()[:1], rows["done"].to_numpy()[:1])
        return pd.DataFrame([(key[0], chunk, due[0], done[0]) for chunk, due, done in found if chunk is not None],
                            columns=["item_name", "chunk", "first_due", "done"])

    known = None
    for tables in reversed(levels):
        tables = tables.withColumn("parent", F.floor(F.col("chunk") / fan_in))
        tables = (tables.withColumns({"first_due": F.lit(gap).cast("long"), "done": F.lit(0).cast("long")}) if known is None
                  else tables.join(known.withColumnRenamed("chunk", "parent"), ["item_name", "parent"]))
        known = tables.groupBy("item_name", "parent").applyInPandas(hand_down, "item_name string, chunk long, first_due long, done long")

    def refill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("sold")
        sold, due, at = rows["sold"].to_numpy(), int(rows["first_due"].iloc[0]), []
        since = [due - gap]
        while (i := int(np.searchsorted(sold, due))) < len(sold):
            at.append(i)
            since.append(int(sold[i]))
            due = since[-1] + gap
        found = rows.iloc[at]
        units = found["sold"].to_numpy() - np.array(since[:-1], np.int64)
        return found.assign(refill_no=found["done"] + np.arange(1, len(at) + 1), stock_before=full - units, units=units)[
            ["item_name", "refill_no", "partition", "offset", "ts", "stock_before", "units"]]

    return highs.join(known, ["item_name", "chunk"]).groupBy("item_name", "chunk").applyInPandas(
        refill, "item_name string, refill_no long, partition int, offset long, ts timestamp, stock_before long, units long")
