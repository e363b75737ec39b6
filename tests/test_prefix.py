"""Chunked prefix scans equal a plain window function."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.operators.prefix import prefix_scan


def test_prefix_matches_window(spark):
    random.seed(3)
    rows = [("hot" if random.random() < 0.6 else f"k{random.randint(0, 9)}", i, random.randint(-5, 9))
            for i in range(3000)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, t long, v long")
    got = prefix_scan(df, "key", ["t"], F.floor(F.col("t") / 97),
                      [("s", "sum", "v"), ("c", "count", "v"), ("m", "max", "v")])
    w = Window.partitionBy("key").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("key", "t", "v", F.sum("v").over(w).alias("s"), F.count("*").over(w).alias("c"),
                     F.max("v").over(w).alias("m"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_exclusive_prefix(spark):
    rows = [(p, o, (o * 37) % 101) for p in range(3) for o in range(500)]
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = prefix_scan(df, "p", ["o"], F.floor(F.col("o") / 64), [("m", "max", "v")], inclusive=False)
    w = Window.partitionBy("p").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("p", "o", "v", F.max("v").over(w).alias("m"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("small_chunks", [False, True])
def test_highest_sum_before_each_row(spark, small_chunks):
    r = random.Random(7)
    rows = [(r.choice(["hot", "hot", "a", None]), i, r.choice([-9, -2, 0, 3, 4, None])) for i in range(2000)] + [("none", 1, None), ("none", 90, None)]
    df = spark.createDataFrame(rows, "key string, t long, v long")
    got = prefix_scan(df.filter("key is not null"), "key", ["t"], F.floor(F.col("t") / 40),
                      [("s", "sum", "v"), ("top", "peak", "s"), ("c", "count", "v")], inclusive=False, small_chunks=small_chunks)
    w = Window.partitionBy("key").orderBy("t")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.filter("key is not null").withColumn("_s", F.sum("v").over(w)).select(
        "key", "t", "v", F.sum("v").over(before).alias("s"), F.max("_s").over(before).alias("top"), F.count("*").over(before).alias("c"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_keyed_fold_with_user_functions(spark):
    from keyledger.operators.prefix import keyed_fold
    random.seed(5)
    rows = [("hot" if random.random() < 0.5 else f"k{random.randint(0, 5)}", i, random.randint(1, 9))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, t long, v long")

    # A user fold: running total and running maximum of v.
    def scan(pdf):
        pdf["total"] = pdf["v"].cumsum()
        pdf["peak"] = pdf["v"].cummax()
        return pdf

    def merge(a, b):
        return {"total": a["total"] + b["total"], "peak": max(a["peak"], b["peak"])}

    def combine(carry, pdf):
        pdf = pdf.copy()
        pdf["total"] = pdf["total"] + carry["total"]
        pdf["peak"] = pdf["peak"].clip(lower=carry["peak"])
        return pdf

    got = keyed_fold(df, "key", ["t"], F.floor(F.col("t") / 50), [("total", T.LongType()), ("peak", T.LongType())],
                     scan, combine, merge)
    w = Window.partitionBy("key").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("key", "t", "v", F.sum("v").over(w).alias("total"), F.max("v").over(w).alias("peak"))
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
