"""Runs of repeated words against a plain search of all stretches."""

import random

from pyspark.sql import functions as F

from keyledger.llm.repeated_runs import collapse_runs


def plain_runs(words):
    """Every maximal stretch with its smallest period, found by trying all lags."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # smaller lags come first
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def expected(text):
    words = (text or "").encode().split()
    runs = plain_runs(words)
    again = {i for s, n, q in runs for i in range(s + q, s + n)}
    return len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in again).decode()


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    return got


def test_random_texts_match_a_plain_search(spark):
    r, texts = random.Random(5), []
    for _ in range(1500):
        words = [r.choice("abc"[:r.randint(1, 3)]) for _ in range(r.randint(0, 50))]
        if r.random() < 0.6:  # a stretch that repeats, perhaps with a word changed
            block = [r.choice("abcdef") for _ in range(r.randint(1, 9))]
            turn = (block * 9)[:r.randint(1, 9 * len(block))]
            if r.random() < 0.3:
                turn[r.randrange(len(turn))] = "x"
            words[len(words) // 2:len(words) // 2] = turn
        texts.append(" ".join(words))
    got = check(spark, texts)
    assert sum(len(runs) > 1 for _, runs, _ in got.values()) > 100


def test_odd_texts(spark):
    check(spark, [None, "", " \t\n", "a", "a " * 5, "a " * 6, "A a " * 8, "\x1fa\x1f " * 7, "é è\n" * 7, "no no no no no no",
                  "one two three four " * 3 + "one two three", "one two three four " * 4])


def test_a_very_long_text_with_a_long_period(spark):
    r = random.Random(1)
    period = [str(r.randrange(10 ** 6)) for _ in range(30_000)]
    text = " ".join(["start", *period * 5, "end"])
    got = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(x) for x in got["runs"]] == [(1, 150_000, 30_000)]
    assert got["collapsed"] == " ".join(["start", *period, "end"])


def test_an_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
