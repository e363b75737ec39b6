"""Inputs at the edge of what the loaders and decoders accept."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from keyledger.operators import decode
from keyledger.operators.enrich import exact_amount
from keyledger.operators.windows import sliding_sales
from keyledger.sources import landing

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
NOW = dt.datetime(2026, 11, 1)


def records(spark, values):
    return spark.createDataFrame([(b"k", v.encode(), "t", 0, i, NOW) for i, v in enumerate(values)], RECORD)


def test_values_that_are_not_one_json_object_are_rejected(spark):
    good = '{"userName":"u","itemName":"i","transactionDate":1,"quantity":2}'
    bad = [good.replace('"', "'"), good + ' {"x":1}', good + "}", good + "," + good, "", "null", good[:-1], good.replace(":2", ':"12\\n"'),
           good + "]x", good + '] {"z":1}', good + ',{"\\u0001end":0}]', good + ',{"\\u0001end":0}', "[" + good + "]"]
    assert [r.offset for r in decode.decode_orders(records(spark, [good, *bad])).collect()] == [0]
    assert decode.order_rejects(records(spark, [good, *bad])).count() == len(bad)


def test_prices_are_finite_numbers(spark):
    prices = ["1e15", "0.00005", "NaN", "Infinity", "2e17", "1e400"]
    item = '{"itemName":"i","address":"a","type":"t","price":%s}'
    got = decode.decode_items(records(spark, [item % p for p in prices])).collect()
    assert {r.offset: r.price for r in got} == {0: 1e15, 1: 0.00005, 4: 2e17}


def test_large_and_small_prices_sum_exactly(spark):
    rows = spark.createDataFrame([(3, 1e15), (1, 0.00005)], "quantity int, item_price double")
    assert [float(r[0]) for r in rows.select(exact_amount()).collect()] == [3e15, 0.00005]


def test_far_future_orders_have_windows(spark):
    # An order time sent in microseconds lies tens of thousands of years ahead.
    rows = [("a", 1, 2.0, 0, 10 ** 17, 1_793_491_200_000_000), ("a", 2, 2.0, 200_000, 5, 1_793_491_200_000_000), ("a", 1, 2.0, 1, 1, 1_793_491_200_000)]
    orders = spark.createDataFrame(rows, "item_name string, quantity int, item_price double, partition int, offset bigint, ms bigint")
    orders = orders.withColumn("ts", F.timestamp_millis("ms"))
    got = sliding_sales(orders, ["item_name"], 3_600_000, 5_000).groupBy("last_partition", "last_offset", "qty").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1, 720), (200_000, 5, 3, 720)]


def test_landing_lines_with_odd_ends(spark):
    lines = ["u, i, 2026-11-01 10:00:00, 4\r", "u, i, 2026-11-01 10:00:00, 4\r\r", "u, i, 2026-11-01 10:00:00, 4 , ,", "u" + "," * 6000, ",".join("ab" * 3000)]
    rows = [("/home/users/landing/orders/2026-11-01/orders-0000-000001.csv", i, x) for i, x in enumerate(lines)]
    files = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert sorted(r.line_no for r in landing.load_orders(files).collect()) == [0, 2]
    assert landing.rejects(files).count() == 3


@pytest.mark.parametrize("large", [100_000, 0])
def test_prices_of_any_size_are_ranked(spark, tmp_path, monkeypatch, large):
    from keyledger.operators import sales
    from keyledger.plans import shop
    from tests.shopdata import shop_tables
    monkeypatch.setattr(sales, "LARGE_CATEGORY", large)
    prices = {"dust": 0.00005, "gold": 1e15, "moon": 2e17, "sand": 0.00004}
    items = [(name, "SH", "t", price) for name, price in prices.items()]
    orders = [("Ann", name, 1_793_491_200_000 + 1000 * k, k + 1) for k, name in enumerate(prices)]
    tables = shop_tables(spark, str(tmp_path), [("Ann", "SH", "female", 19)], items, orders)
    want = {name: ((k + 1) * prices[name], rank) for k, (name, rank) in enumerate(zip(prices, (4, 2, 1, 3)))}
    whole = {r.item_name: (r.amount, r["rank"]) for r in shop.category_rank_all_time(spark, tables).collect()}
    assert whole == want
    day = shop.category_ranking_daily(spark, tables).collect()
    assert len(day) == 16 and {(r.item_name, r.amount, r["rank"]) for r in day} == {(k, *v) for k, v in want.items()}
    shared = shop.category_ranking(spark, tables).groupBy("window_start").agg(F.collect_set(F.struct("item_name", "amount", "rank")).alias("s"))
    full = shared.where(F.size("s") == 4).first()["s"]
    assert {r.item_name: (r.amount, r["rank"]) for r in full} == want
