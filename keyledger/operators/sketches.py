"""Approximate aggregates in bounded memory.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
both built into Spark as mergeable partial aggregates. Frequent items use
mergeable Misra-Gries summaries: each task keeps at most ``k`` counters, and
summaries merge by adding counters, so the total error stays below N/(k+1).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger._workers import ship_by_value

ship_by_value(__name__)


def approx_distinct(df: DataFrame, group: list[str], col: str, rsd: float = 0.01,
                    out: str = "est") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``col`` values per group.

    With ``rsd`` 0.01 the sketch has 2^14 registers; for small counts it
    falls back to linear counting, which is exact in practice (one buyer
    is estimated as 1).
    """
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, group: list[str], col: str, qs: list[float], names: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; rank error at most n / accuracy."""
    p = F.percentile_approx(col, qs, accuracy)
    agg = df.groupBy(*group).agg(p.alias("_q"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*group, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(batches, col: str, k: int):
    """Misra-Gries summary of one task's values, then its token count."""
    counters: dict[str, int] = {}
    n = 0
    for pdf in batches:
        vc = pdf[col].value_counts(dropna=True)
        n += int(vc.sum())
        for word, c in vc.items():
            counters[word] = counters.get(word, 0) + int(c)
        if len(counters) > k:
            vals = np.fromiter(counters.values(), dtype=np.int64, count=len(counters))
            cut = int(np.partition(vals, len(vals) - k - 1)[len(vals) - k - 1])
            counters = {w: c - cut for w, c in counters.items() if c > cut}
    words = list(counters.keys())
    yield pd.DataFrame({"word": words + [None], "est": list(counters.values()) + [0],
                        "n": [0] * len(words) + [n]})


def frequent_items(df: DataFrame, col: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Values whose count is at least ``support`` x N, with estimated counts.

    N is the number of non-null values. Estimates are below the true count
    by at most ``error`` x N / 2; values are reported when the estimate
    reaches (support - error / 2) x N, so every value at the support is
    reported and none below support - error.
    """
    k = int(math.ceil(2.0 / error))
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("est", T.LongType()),
                           T.StructField("n", T.LongType())])

    def fn(batches):
        yield from _misra_gries(batches, col, k)

    summaries = df.select(col).mapInPandas(fn, schema)
    merged = summaries.groupBy("word").agg(F.sum("est").alias("est"), F.sum("n").alias("n"))
    total = merged.filter(F.col("word").isNull()).select(F.col("n").alias("_N"), F.lit(1).alias("_one"))
    cand = merged.filter(F.col("word").isNotNull()).withColumn("_one", F.lit(1))
    j = cand.join(F.broadcast(total), "_one")
    thresh = (F.lit(support) - F.lit(error) / 2) * F.col("_N")
    return j.filter(F.col("est") >= thresh).select(F.col("word").alias(col), F.col("est").alias("est_count"))
