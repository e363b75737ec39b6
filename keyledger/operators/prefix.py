"""Running aggregates in a key's order, without gathering a key into one task.

A running sum per buyer, or a running maximum per topic partition, is a
prefix scan over each key's rows in a fixed order. A plain window function
partitioned by the key puts all of a key's rows into one task, so a key
holding a third of the table would run alone. Here each key's rows are cut
into chunks by a column that rises with the order (an hour of the order
time, a range of offsets): the scan runs per (key, chunk), which spreads a
hot key over many tasks, and each chunk then adds the totals of the key's
earlier chunks. The table of chunk totals has one row per (key, chunk), far
smaller than the rows, and its per-key window sees only a key's chunks.

Everything is a deterministic DataFrame plan; supported aggregates are the
associative 'sum', 'count' and 'max', and 'peak', the highest value of a sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger._workers import ship_by_value

ship_by_value(__name__)


def _agg(how: str, src: str) -> Column:
    if how == "count":
        return F.count(F.lit(1))
    if how == "max":
        return F.max(src)
    return F.sum(src)


def _combine(how: str, local: Column, carry: Column) -> Column:
    if how == "max":
        return (F.when(carry.isNull(), local).when(local.isNull(), carry)
                 .otherwise(F.greatest(local, carry)))
    return F.when(carry.isNull(), local).otherwise(F.coalesce(local, F.lit(0)) + carry)


def prefix_scan(df: DataFrame, key: str, order: list[str], chunk: Column,
                specs: list[tuple[str, str, str]], inclusive: bool = True, small_chunks: bool = False) -> DataFrame:
    """Add running aggregates per ``key`` in ``order``.

    ``chunk`` must not decrease along ``order`` within a key. ``specs``
    lists (output column, 'sum' | 'count' | 'max' | 'peak', source column).
    The source of a 'peak' is the output column of a 'sum' in ``specs``; it is
    the highest value that this running sum reached, after any row.
    ``inclusive`` includes the current row; otherwise the aggregate covers
    the rows strictly before it (null for a key's first row).

    Chunk totals are an aggregate of their own, which reduces long chunks before
    the shuffle. With ``small_chunks`` they are read off each chunk's last row
    instead, as an aggregate would hold nearly as many groups as there are rows.
    """
    d = df.withColumn("_chunk", chunk)
    in_order = Window.partitionBy(key, "_chunk").orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    summed = {out: src for out, how, src in specs if how == "sum"}
    peaks = {out: src for out, how, src in specs if how == "peak"}
    d = d.select("*", *[F.sum(summed[src]).over(so_far).alias(f"_s_{out}") for out, src in peaks.items()])
    steps = [(out, "max", f"_s_{out}") if how == "peak" else (out, how, src) for out, how, src in specs]

    local = d.select("*", *[_agg(how, src).over(so_far if inclusive else before).alias(f"_l_{out}") for out, how, src in steps])
    if small_chunks:
        totals = d.select(key, "_chunk", *[_agg(how, src).over(so_far).alias(f"_t_{out}") for out, how, src in steps],
                          F.lead(F.lit(True)).over(in_order).alias("_more")).filter("_more is null")
    else:
        totals = d.groupBy(key, "_chunk").agg(*[_agg(how, src).alias(f"_t_{out}") for out, how, src in steps])

    def above(src: str, value: str) -> Column:
        """A sum within a chunk, counted from the key's first row."""
        return F.coalesce(F.col(f"_c_{src}"), F.lit(0)) + F.col(value)

    w_prev = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select("*", *[(F.max if how == "max" else F.sum)(f"_t_{out}").over(w_prev).alias(f"_c_{out}")
                                   for out, how, _ in steps if out not in peaks])
    carries = carries.select("*", *[F.max(above(src, f"_t_{out}")).over(w_prev).alias(f"_c_{out}") for out, src in peaks.items()])
    # A key's first chunk has nothing to add.
    carries = carries.select(key, "_chunk", *[f"_c_{out}" for out, *_ in specs]).filter(
        " or ".join(f"_c_{out} is not null" for out, *_ in specs))
    j = local.join(carries, [key, "_chunk"], "left")
    outs = []
    for out, how, _ in steps:
        within = above(peaks[out], f"_l_{out}") if out in peaks else F.col(f"_l_{out}")
        v = _combine(how, within, F.col(f"_c_{out}"))
        if how == "count":
            v = F.coalesce(v, F.lit(0)) if inclusive else v
        outs.append(v.alias(out))
    return j.select(*df.columns, *outs)


def keyed_fold(df: DataFrame, key: str, order: list[str], chunk: Column, state: list[tuple[str, T.DataType]],
               scan, combine, merge) -> DataFrame:
    """Fold user functions over each key's rows in ``order``, chunk by chunk.

    The fold must form a monoid so that chunks can run in parallel:

    - ``scan(pdf)`` gets one (key, chunk) group sorted by ``order`` and
      returns it with the ``state`` columns holding the running state from
      the identity, this row included;
    - ``merge(a, b)`` combines two states (dicts of the state columns), ``a``
      before ``b``;
    - ``combine(carry, pdf)`` applies the state of the key's earlier chunks
      (a dict) to a chunk's running states.

    A chunk's total is its last running state; each key's chunk totals
    (one row per chunk) are merged in chunk order into carries, which are
    joined back and applied. ``state`` lists (column, Spark data type).
    """
    import pandas as pd

    d = df.withColumn("_chunk", chunk)
    state_cols = [c for c, _ in state]
    local_schema = T.StructType(d.schema.fields + [T.StructField(c, t) for c, t in state])

    def local_fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return scan(pdf.sort_values(order, kind="stable").reset_index(drop=True))

    local = d.groupBy(key, "_chunk").applyInPandas(local_fn, local_schema)
    last = F.max_by(F.struct(*state_cols), F.struct(*order))
    totals = local.groupBy(key, "_chunk").agg(last.alias("_t")).select(key, "_chunk", "_t.*")
    carry_schema = T.StructType([d.schema[key], T.StructField("_chunk", d.schema["_chunk"].dataType)]
                                + [T.StructField(f"_c_{c}", t) for c, t in state])

    def carry_fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="stable").reset_index(drop=True)
        acc, rows = None, []
        for rec in pdf.to_dict("records"):
            if acc is not None:
                rows.append({key: rec[key], "_chunk": rec["_chunk"], **{f"_c_{c}": acc[c] for c in state_cols}})
            cur = {c: rec[c] for c in state_cols}
            acc = cur if acc is None else merge(acc, cur)
        return pd.DataFrame(rows, columns=[f.name for f in carry_schema.fields])

    carries = totals.groupBy(key).applyInPandas(carry_fn, carry_schema)
    joined = local.join(carries, [key, "_chunk"], "left")
    out_schema = T.StructType([f for f in local_schema.fields if f.name != "_chunk"])

    def apply_fn(batches):
        for pdf in batches:
            has = pdf[f"_c_{state_cols[0]}"].notna()
            parts = [pdf[~has]]
            for _, grp in pdf[has].groupby([key, "_chunk"], sort=False):
                carry = {c: grp[f"_c_{c}"].iloc[0] for c in state_cols}
                parts.append(combine(carry, grp))
            out = pd.concat(parts, ignore_index=True) if parts else pdf
            yield out[[f.name for f in out_schema.fields]]

    return joined.mapInPandas(apply_fn, out_schema)
