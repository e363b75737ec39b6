"""Jobs without reference SQL, checked by exact round trips and brute force."""

import os
import struct

from pyspark.sql import functions as F

from keyledger.operators import decode
from keyledger.plans import shop, topics, words


def test_encoded_orders_decode_back(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    enc = topics.encode_order_records(spark, root)
    recs = enc.select("key", "value", F.lit("orders").alias("topic"), "partition", "offset",
                      F.lit(None).cast("timestamp").alias("timestamp"))
    back = decode.decode_orders(recs).select("partition", "offset", "user_name", "item_name", "ts", "quantity")
    orig = shop.orders(spark, root).select("partition", "offset", "user_name", "item_name", "ts", "quantity")
    assert back.count() == orig.count()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_count_records_hold_big_endian_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = words.encode_count_records(spark, root).collect()
    counts = {(r.flush_time, r.word): r["count"] for r in words.flushed_word_count(spark, root).collect()}
    assert len(rows) == len(counts)
    for r in rows:
        assert struct.unpack(">i", r.value)[0] == counts[(r.flush_time, r.key.decode("utf-8"))]


def test_repartition_by_item_routes_each_item_to_one_partition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = topics.repartition_by_item(spark, root)
    per_item = df.groupBy("item_name").agg(F.countDistinct("target_partition").alias("n"))
    assert per_item.filter(F.col("n") > 1).count() == 0
    assert df.filter((F.col("target_partition") < 0) | (F.col("target_partition") > 5)).count() == 0


def test_stored_keys_sit_where_the_hash_sends_them(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert topics.route_by_key(spark, root).filter(~F.col("matches")).count() == 0
