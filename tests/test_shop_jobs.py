"""The shop jobs on the small sample and on an edge set built here."""

import os

import pytest
from pyspark.sql import functions as F

from keyledger.plans import shop
from tests.shopdata import (EDGE_ITEMS, EDGE_ORDERS, EDGE_USERS, SAMPLE_ITEMS, SAMPLE_ORDERS,
                            SAMPLE_USERS, T0_MS, shop_tables, ts)


@pytest.fixture(scope="module")
def sample(spark, scratch):
    return shop_tables(spark, os.path.join(scratch, "sample"), SAMPLE_USERS, SAMPLE_ITEMS, SAMPLE_ORDERS)


@pytest.fixture(scope="module")
def edge(spark, scratch):
    return shop_tables(spark, os.path.join(scratch, "edge"), EDGE_USERS, EDGE_ITEMS, EDGE_ORDERS)


def test_local_sales_by_gender_sample(spark, sample):
    got = {r.gender: r.amount for r in shop.local_sales_by_gender(spark, sample).collect()}
    assert got == {"female": 20333.28, "male": 24173.28}


def test_sales_by_region_gender_sample(spark, sample):
    got = sorted(tuple(r) for r in shop.sales_by_region_gender(spark, sample).collect())
    assert got == [("BJ", "male", 4, 16, 56622.08), ("GZ", "female", 4, 15, 60173.2),
                   ("SH", "female", 4, 12, 41786.56), ("SZ", "male", 4, 12, 45006.56)]


def test_category_ranking_sample(spark, sample):
    r = shop.category_ranking(spark, sample)
    agg = r.agg(F.count("*").alias("n"), F.countDistinct("window_start").alias("w"),
                F.sum(F.col("amount").cast("decimal(20,2)")).alias("total"),
                F.min("window_start").alias("first"), F.max("window_start").alias("last"),
                F.max("rank").alias("maxrank")).first()
    assert (agg.n, agg.w, float(agg.total), agg.maxrank) == (2892, 723, 146583648.00, 1)
    assert agg.first == ts(T0_MS - 3595_000) and agg.last == ts(T0_MS + 15_000)
    at = {(row.window_start, row.item_name): (row.amount, row.total_quantity, row.last_quantity)
          for row in r.filter(F.col("window_start").isin(ts(T0_MS - 3595_000), ts(T0_MS), ts(T0_MS + 15_000))).collect()}
    assert at[(ts(T0_MS - 3595_000), "iphone")] == (16166.64, 3, 3)
    assert at[(ts(T0_MS), "iwatch")] == (40033.20, 15, 3)
    assert at[(ts(T0_MS), "ipod")] == (24555.44, 13, 3)
    assert at[(ts(T0_MS + 15_000), "ipad")] == (19555.52, 4, 4)


def test_local_sales_by_gender_edge(spark, edge):
    got = {r.gender: r.amount for r in shop.local_sales_by_gender(spark, edge).collect()}
    assert got == {"female": 50.0, "male": 60.0}


def test_sales_by_region_gender_edge(spark, edge):
    got = sorted(tuple(r) for r in shop.sales_by_region_gender(spark, edge).collect())
    assert got == [("BJ", "female", 3, 5, 35.0), ("BJ", "male", 1, 4, 40.0),
                   ("SH", "female", 1, 2, 15.0), ("SH", "male", 2, 5, 20.0)]


@pytest.mark.parametrize("method", ["panes", "explode"])
def test_category_ranking_edge(spark, edge, method):
    r = shop._ranking(spark, edge, 3_600_000, 5_000, method).filter(F.col("type") == "phone")
    def at(sec):
        rows = r.filter(F.col("window_start") == ts(T0_MS + sec * 1000)).orderBy("rank").collect()
        return [(x.item_name, x.amount, x.rank) for x in rows]
    assert at(-3595) == [("a", 20.0, 1), ("c", 15.0, 2)]
    assert at(0) == [("a", 20.0, 1), ("b", 20.0, 2), ("c", 15.0, 3)]
    assert at(5) == [("b", 20.0, 1)]


def test_orphans_and_enrichment_defaults(spark, edge):
    e = {(r.user_name, r.item_name, r.quantity): r for r in shop.enriched_orders(spark, edge).collect()}
    zed = e[("Zed", "nope", 1)]
    assert (zed.user_address, zed.gender, zed.age, zed.item_address, zed.item_type, zed.item_price) == \
        (None, None, 0, None, None, 0.0)
    o = shop.orphan_orders(spark, edge).collect()
    assert sorted((r.user_name, r.item_name, r.missing_user, r.missing_item) for r in o) == \
        [("Bob", "nope", False, True), ("Zed", "a", True, False), ("Zed", "nope", True, True)]
