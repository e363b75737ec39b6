"""Small shop tables built by the tests, written in the topic-table layout."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from keyledger.schemas import RECORD

T0_MS = 1478822400000  # 2016-11-11 00:00:00 UTC


def jvm_hash_partition(key: str | None, n: int) -> int:
    if key is None:
        return 0
    data = key.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return (h & 0x7FFFFFFF) % n


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


class TopicWriter:
    """Appends records to a topic, giving each partition rising offsets."""

    def __init__(self, topic: str, partitions: int):
        self.topic, self.partitions = topic, partitions
        self.next = [0] * partitions
        self.rows = []

    def send(self, key: str | None, value: str | None, time_ms: int, partition: int | None = None,
             raw_value: bytes | None = None):
        p = jvm_hash_partition(key, self.partitions) if partition is None else partition
        off = self.next[p]
        self.next[p] += 1
        v = raw_value if raw_value is not None else (value.encode() if value is not None else None)
        self.rows.append((key.encode() if key is not None else None, v, self.topic, p, off, ts(time_ms)))
        return p, off

    def copy_last(self):
        """Land the last record twice, as an at-least-once copier may."""
        self.rows.append(self.rows[-1])


def order_json(user, item, time_ms, qty):
    return json.dumps({"userName": user, "itemName": item, "transactionDate": time_ms, "quantity": qty},
                      separators=(",", ":"), ensure_ascii=False)


def user_json(name, address, gender, age):
    return json.dumps({"name": name, "address": address, "gender": gender, "age": age},
                      separators=(",", ":"), ensure_ascii=False)


def item_json(name, address, type_, price):
    return json.dumps({"itemName": name, "address": address, "type": type_, "price": price},
                      separators=(",", ":"), ensure_ascii=False)


def write_tables(spark: SparkSession, root: str, writers: list[TopicWriter]) -> str:
    names = {"orders": "order_records", "users": "user_records", "items": "product_records",
             "words": "word_records"}
    for w in writers:
        df = spark.createDataFrame(w.rows, RECORD)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, names[w.topic] + ".parquet"))
    return root


def shop_tables(spark, root, users, items, orders, profile_time_ms=None):
    """users: (name, address, gender, age); items: (name, address, type, price);
    orders: (user, item, time_ms, qty), sent in list order."""
    pt = profile_time_ms if profile_time_ms is not None else T0_MS - 86_400_000
    uw, iw, ow = TopicWriter("users", 3), TopicWriter("items", 6), TopicWriter("orders", 3)
    for u in users:
        uw.send(u[0], user_json(*u), pt)
    for i in items:
        iw.send(i[0], item_json(*i), pt)
    for o in orders:
        ow.send(o[0], order_json(*o), o[2] + 150)
    ww = TopicWriter("words", 3)
    ww.send(None, "hello", T0_MS)
    return write_tables(spark, root, [uw, iw, ow, ww])


SAMPLE_USERS = [("Jack", "BJ", "male", 23), ("Lily", "SH", "female", 21),
                ("Mike", "SZ", "male", 22), ("Lucy", "GZ", "female", 20)]
SAMPLE_ITEMS = [("iphone", "BJ", "phone", 5388.88), ("ipad", "SH", "pad", 4888.88),
                ("iwatch", "SZ", "watch", 2668.88), ("ipod", "GZ", "pod", 1888.88)]
_CELLS = {"Jack": [(3, 1), (4, 2), (5, 3), (4, 4)], "Lily": [(2, 8), (3, 6), (4, 7), (3, 9)],
          "Mike": [(4, 13), (2, 11), (3, 12), (3, 14)], "Lucy": [(5, 19), (4, 17), (3, 18), (3, 16)]}
SAMPLE_ORDERS = sorted(
    [(u, SAMPLE_ITEMS[i][0], T0_MS + sec * 1000, q) for u, cells in _CELLS.items()
     for i, (q, sec) in enumerate(cells)], key=lambda o: o[2])

EDGE_USERS = [("Ann", "BJ", "female", 18), ("Bob", "SH", "male", 35), ("Cy", "BJ", "male", 17),
              ("Di", "SH", "female", 36)]
EDGE_ITEMS = [("a", "BJ", "phone", 10.00), ("b", "SH", "phone", 20.00), ("c", "BJ", "phone", 5.00),
              ("d", "SH", "pad", 7.50)]
EDGE_ORDERS = [("Ann", "c", T0_MS + 0, 1), ("Ann", "a", T0_MS + 4000, 2), ("Bob", "b", T0_MS + 5000, 1),
               ("Cy", "a", T0_MS + 6000, 4), ("Di", "d", T0_MS + 7000, 2), ("Zed", "a", T0_MS + 8000, 1),
               ("Bob", "nope", T0_MS + 9000, 4), ("Zed", "nope", T0_MS + 10000, 1),
               ("Ann", "c", T0_MS + 3000, 2)]
