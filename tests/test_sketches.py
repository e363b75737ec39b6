"""Approximate aggregates stay inside their stated error."""

import random

from pyspark.sql import functions as F

from keyledger.operators.sketches import approx_distinct, frequent_items


def test_frequent_items_bounds(spark):
    random.seed(11)
    words = []
    for i in range(200):
        words += [f"w{i}"] * max(1, int(2000 / (i + 1)))
    words += [f"rare{i}" for i in range(20000)]
    random.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    n = len(words)
    truth = {}
    for w in words:
        truth[w] = truth.get(w, 0) + 1
    got = {r.word: r.est_count for r in frequent_items(df, "word", 0.001, 0.0001).collect()}
    for w, c in truth.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, e in got.items():
        assert abs(e - truth[w]) <= 0.0001 * n


def test_approx_distinct_small_groups_exact(spark):
    rows = [("one", "u1"), ("one", "u1"), ("two", "u1"), ("two", "u2"), ("two", None)]
    rows += [("many", f"u{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "item string, user string")
    got = {r.item: r.est for r in approx_distinct(df, ["item"], "user").collect()}
    assert got["one"] == 1 and got["two"] == 2
    assert abs(got["many"] - 5000) <= 250
