"""Landing-file loaders on lines made up for the test."""

import datetime as dt

from keyledger.sources import landing

LINES = [
    ("landing/orders/d/o.csv", 1, "a, b ,2026-11-01 10:00:00,4"),
    ("landing/orders/d/o.csv", 2, "a,b,2026-11-01 10:00:00,4,,"),
    ("landing/orders/d/o.csv", 3, "a,,2026-11-01 10:00:00,4"),
    ("landing/orders/d/o.csv", 4, "a,b,2026-11-01 10:00:00,"),
    ("landing/orders/d/o.csv", 5, '"a,b",c,2026-11-01 10:00:00,4'),
    ("landing/orders/d/o.csv", 6, ""),
    ("landing/orders/d/o.csv", 7, "   \r"),
    ("landing/orders/d/o.csv", 8, "a,b,2026-11-31 10:00:00,4\r"),
    ("landing/orders/d/o.csv", 9, "a,b,2026-11-32 10:00:00,4"),
    ("landing/orders/d/o.csv", 10, "a,b,2026/11/01 10:00:00,4"),
    ("landing/orders/d/o.csv", 11, "a,b,2026-11-01 10:00:00,4 "),
    ("landing/orders/d/o.csv", 12, "﻿a,b,2026-11-01 10:00:00,-7"),
    ("landing/orders/d/o.csv", 13, "a,b,2026-11-01 10:00:00,99999999999"),
    ("landing/orders/d/o.csv", 13, "a,b,2026-11-01 10:00:00,99999999999"),
    ("landing/users/d/u.csv", 1, "  Ann , BJ,female, 18"),
    ("landing/users/d/u.csv", 2, "Bob,SH,male,twenty"),
    ("landing/users/d/u.csv", 3, "Cy,,,17"),
    ("landing/items/d/i.csv", 1, "x,BJ,phone, 1299 "),
    ("landing/items/d/i.csv", 2, "y,BJ,phone,1e2"),
    ("landing/items/d/i.csv", 3, "z,BJ,phone,abc"),
    ("landing/other/d/i.csv", 1, "z,BJ,phone,abc"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_orders(spark):
    got = {r.line_no: r for r in landing.load_orders(_lines(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 8, 12]
    assert (got[1].user_name, got[1].item_name, got[1].quantity) == ("a", "b", 4)
    assert got[3].item_name == ""
    assert got[8].ts == dt.datetime(2026, 11, 30, 10, 0, 0)
    assert got[12].user_name == "﻿a" and got[12].quantity == -7
    assert got[1].value == '{"userName":"a","itemName":"b","transactionDate":1793527200000,"quantity":4}'


def test_users_and_items(spark):
    users = {r.line_no: r for r in landing.load_users(_lines(spark)).collect()}
    assert sorted(users) == [1, 3]
    assert (users[1].name, users[1].address, users[1].age) == ("  Ann", "BJ", 18)
    assert (users[3].address, users[3].gender) == ("", "")
    items = {r.line_no: r for r in landing.load_items(_lines(spark)).collect()}
    assert sorted(items) == [1, 2]
    assert items[1].price == 1299.0 and items[1].value.endswith('"price":1299.0}')
    assert items[2].price == 100.0


def test_rejects_partition_the_lines(spark):
    rej = {(r.file_name, r.line_no): r.reason for r in landing.rejects(_lines(spark)).collect()}
    assert rej[("landing/orders/d/o.csv", 4)] == "field_count"
    assert rej[("landing/orders/d/o.csv", 5)] == "field_count"
    assert rej[("landing/orders/d/o.csv", 6)] == "blank"
    assert rej[("landing/orders/d/o.csv", 7)] == "blank"
    assert rej[("landing/orders/d/o.csv", 9)] == "bad_time"
    assert rej[("landing/orders/d/o.csv", 10)] == "bad_time"
    assert rej[("landing/orders/d/o.csv", 11)] == "bad_number"
    assert rej[("landing/orders/d/o.csv", 13)] == "bad_number"
    assert rej[("landing/users/d/u.csv", 2)] == "bad_number"
    assert rej[("landing/items/d/i.csv", 3)] == "bad_number"
    assert not any(k[0].startswith("landing/other") for k in rej)
    loaded = (landing.load_orders(_lines(spark)).count() + landing.load_users(_lines(spark)).count()
              + landing.load_items(_lines(spark)).count())
    distinct_known = len({(f, n) for f, n, _ in LINES if "/other/" not in f})
    assert loaded + len(rej) == distinct_known
