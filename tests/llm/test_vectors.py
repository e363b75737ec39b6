"""Hard negatives and near-duplicate vectors against brute force, on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.llm import hard_negatives, near_vectors
from keyledger.llm.hard_negatives import mine_hard_negatives
from keyledger.llm.near_vectors import link_near_vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def finite(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def clouds(seed, centres, size, dims, spread):
    r = np.random.default_rng(seed)
    x = np.repeat(r.normal(size=(centres, dims)), size, 0) + spread * r.normal(size=(centres * size, dims))
    return (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32).tolist()


ODD = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 0.0], [0.0] * 12, [], [1.0], [3e38, 1.0], [-2.0] * 12]


def expected_negatives(rows):
    rows = [(i, np.floor(np.clip(256 * np.array((v + [0.0] * 12)[:12], float), -2 ** 22, 2 ** 22)).astype(int), k)
            for i, v, k in rows if finite(v) and k is not None]
    out = []
    for a, va, ka in rows:
        if a % 20 == 0:
            score = sorted((-int(va @ v), i, k) for i, v, k in rows if i != a)
            for s, p, _ in [x for x in score if x[2] == ka][:5]:
                band = [x for x in score if x[2] != ka and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
                out += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(band)]
    return sorted(out)


@pytest.mark.parametrize("spread, block", [(0.1, 8192), (0.5, 7)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    vectors = clouds(3, 40, 15, 12, spread) + ODD + [[0.25] * 12] * 30  # ties at the end
    rows = [(i, v, None if i % 97 == 5 else i * 7 % 5) for i, v in enumerate(vectors)]
    got = mine_hard_negatives(spark.createDataFrame(rows, VECTORS).withColumn("rank", F.lit("clash")), F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected_negatives(rows)


def test_segment_bounds_hold():
    a, b = np.random.default_rng(1).normal(size=(2, 50, 13))
    for parts in (1, 3, 4):
        (mean_a, dev_a), (mean_b, dev_b) = hard_negatives.summaries(a, parts), hard_negatives.summaries(b, parts)
        assert (np.abs(a @ b.T - mean_a @ mean_b.T) <= dev_a @ dev_b.T + 1e-9).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(none, F.col("vec_id") % 100 == 0).count() == 0
    assert link_near_vectors(none).count() == 0


def expected_links(rows):
    good = [(i, np.array((v + [0.0] * 12)[:12], float)) for i, v, _ in rows if finite(v) and any(v)]
    x = np.stack([v / np.linalg.norm(v) for _, v in good])
    linked = x @ x.T >= 0.9
    home = {i: i for i, _, _ in rows}
    for i in range(len(good)):
        for j in np.flatnonzero(linked[i]):
            low, high = sorted((home[good[i][0]], home[good[j][0]]))
            if low != high:
                home = {k: low if h == high else h for k, h in home.items()}
    links = {good[i][0]: int(linked[i].sum()) - 1 for i in range(len(good))}
    return {i: (links.get(i, 0), home[i], home[i] == i) for i, _, _ in rows}


@pytest.mark.parametrize("spread, block", [(0.1, 2048), (0.25, 2048), (0.3, 16)])
def test_near_vectors_match_brute_force(spark, monkeypatch, spread, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    vectors = clouds(9, 40, 25, 12, spread) + ODD
    vectors += [[2 * x for x in vectors[0]]] * 20 + vectors[5:9] * 3
    rows = [(i, v, i % 5) for i, v in enumerate(vectors)]
    got = link_near_vectors(spark.createDataFrame(rows, VECTORS).withColumn("component_id", F.lit("clash"))).collect()
    expected = expected_links(rows)
    wrong = [r for r in got if tuple(r)[1:] != expected[r[0]]]
    assert len(got) == len(rows) and wrong == []


def test_close_pairs_share_a_filter_of_a_large_table():
    draw = np.random.default_rng(2)
    a, b = draw.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1)[:, None]
    codes = near_vectors.codebooks(2_000_000, 64)
    f, g = near_vectors.nearest_filters(a, codes), near_vectors.nearest_filters(b, codes)
    assert (f[:, :, None] == g[:, None, :]).any((1, 2)).mean() >= 0.95
