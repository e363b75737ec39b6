"""Sliding windows from panes equal a brute-force count, also across day blocks."""

import datetime as dt
import random

import pytest

from keyledger.operators.windows import sliding_sales

DAY = 86_400_000


def _orders(spark):
    random.seed(7)
    base = 1_793_491_200_000  # a day boundary
    rows = []
    off = 0
    # Orders right around day boundaries, in one busy item, and sparse ones.
    for t in [base - 1, base, base + 1, base + DAY - 3_600_000, base + DAY - 1, base + DAY, base + 2 * DAY - 4_999]:
        for item in ["hot", "cold"]:
            rows.append((item, "t1", t, random.randint(-1, 5), round(random.uniform(0, 50), 2), off % 3, off))
            off += 1
    for _ in range(300):
        t = base + random.randint(0, 2 * DAY)
        rows.append(("hot", "t1", t, random.randint(1, 3), 9.99, off % 3, off))
        off += 1
    return spark.createDataFrame(
        [(i, ty, dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).replace(tzinfo=None), q, p, pa, o)
         for i, ty, t, q, p, pa, o in rows],
        "item_name string, type string, ts timestamp, quantity int, item_price double, partition int, offset bigint")


def _brute(rows, size, hop):
    out = {}
    for r in rows:
        t = int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        last = (t // hop) * hop
        for s in range(last - size + hop, last + 1, hop):
            k = (r.item_name, s)
            units = round(r.quantity * r.item_price * 10_000)
            cur = out.get(k, (0, 0, 0, None))
            lastkey = (t, r.partition, r.offset)
            best = cur[3] if cur[3] is not None and cur[3][0] > lastkey else (lastkey, r.quantity)
            out[k] = (cur[0] + units, cur[1] + r.quantity, cur[2] + 1, best)
    return {k: (v[0], v[1], v[2], v[3][1]) for k, v in out.items()}


@pytest.mark.parametrize("size,hop", [(3_600_000, 5_000), (DAY, 6 * 3_600_000), (3_600_000, 60_000)])
@pytest.mark.parametrize("method", ["panes", "explode"])
def test_sliding_matches_brute_force(spark, size, hop, method):
    df = _orders(spark)
    got = sliding_sales(df, ["item_name"], size, hop, method).collect()
    want = _brute(df.collect(), size, hop)
    got_map = {(r.item_name, r.window_ms): (round(r.exact * 10_000), r.qty, r.orders, r.last_qty) for r in got}
    assert len(got) == len(got_map)
    assert got_map == want
