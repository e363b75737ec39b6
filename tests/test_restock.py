"""Refills equal a plain loop over each item's orders."""

import datetime as dt
import random

import pytest

from keyledger.operators.restock import restocks

ORDERS = "item_name string, ts timestamp, partition int, offset long, quantity int"


def looped(rows, full, low):
    stock, count, out = {}, {}, []
    for item, ts, partition, offset, quantity in sorted((r for r in rows if r[0] is not None), key=lambda r: r[1:4]):
        stock[item] = stock.get(item, full) - (quantity or 0)
        if stock[item] <= low:
            count[item] = count.get(item, 0) + 1
            out.append((item, count[item], partition, offset, ts, stock[item], full - stock[item]))
            stock[item] = full
    return sorted(out)


@pytest.mark.parametrize("chunk_units, fan_in", [(1 << 18, 4096), (64, 4), (700, 3)])
def test_refills_equal_a_loop(spark, chunk_units, fan_in):
    r = random.Random(chunk_units)
    start = dt.datetime(2016, 11, 11)
    rows = [(r.choice(["hot", "hot", "a", "b", None]), start + dt.timedelta(minutes=r.randrange(3000)), r.randrange(3), k,
             r.choice([1, 2, 5, 9, 9, -4, None, 60])) for k in range(4000)]
    rows += [("bulk", start, 0, 9000 + k, q) for k, q in enumerate([399, 1, 5000, -9000, 8999, 401, 2_000_000])] + [("rare", start, 0, 9999, 3)]
    got = restocks(spark.createDataFrame(rows, ORDERS), chunk_units=chunk_units, fan_in=fan_in)
    assert sorted(map(tuple, got.collect())) == looped(rows, 500, 100)


def test_no_orders_need_no_refill(spark):
    assert restocks(spark.createDataFrame([], ORDERS)).count() == 0
