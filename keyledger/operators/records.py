"""Reports and transformations on the log records themselves.

These read the envelope columns (key, value, topic, partition, offset,
timestamp) of one or more topic tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.functions.javahash import key_partition, masked_hash
from keyledger.functions.text import text_or_null
from keyledger.sources.topics import RECORD_ID, utf8


def union_topics(tables: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), tables)


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: first offset, next offset to read, record count.

    ``next_offset`` is the last offset plus one, as a consumer commits it
    after reading everything. Landed copies do not change the count.
    """
    return (records.groupBy("topic", "partition")
                   .agg(F.min("offset").alias("first_offset"),
                        (F.max("offset") + 1).alias("next_offset"),
                        F.count_distinct("offset").alias("records")))


def partition_balance(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct keys, null keys, tombstones, value bytes.

    Copies are removed by a first aggregate on the record id; the second
    aggregates per partition. Distinct keys are counted from (partition,
    key) pairs, so no task holds a partition's whole key set.
    """
    recs = records.select(*RECORD_ID, "key", F.octet_length("value").alias("_vb")) \
                  .distinct()
    per_part = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("key").isNull().cast("long")).alias("null_keys"),
        F.sum(F.col("_vb").isNull().cast("long")).alias("tombstones"),
        F.coalesce(F.sum("_vb"), F.lit(0)).cast("bigint").alias("value_bytes"))
    keys = (recs.filter(F.col("key").isNotNull()).select("topic", "partition", "key").distinct()
                .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("distinct_keys")))
    j = per_part.join(keys, ["topic", "partition"], "left")
    return j.select("topic", "partition", "records",
                    F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
                    "null_keys", "tombstones", "value_bytes")


def hot_keys(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest keys of each topic with their share of its keyed records."""
    recs = (records.filter(F.col("key").isNotNull())
                   .select(*RECORD_ID, "key").distinct())
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    # The per-topic rank keeps only the first rows of each topic (a per-group
    # limit before the sort); the topic total is a separate small aggregate.
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    ranked = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return (ranked.join(totals, "topic")
                  .select("topic", F.col("rank").cast("int"), utf8("key").alias("key_text"),
                          "records", (F.col("records") / F.col("_total")).alias("share")))


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Groups of records with equal topic, partition, key, value and timestamp.

    Such groups come from producer retries, which write a record again at a
    later offset. Landed copies of one offset count once.
    """
    recs = records.distinct()
    grouped = (recs.groupBy("topic", "partition", "key", "value", "timestamp")
                   .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
                   .filter(F.col("copies") >= 2))
    return grouped.select("topic", "partition", "first_offset", "copies",
                          utf8("key").alias("key_text"), utf8("value").alias("value_text"))


def delivery_report(records: DataFrame) -> DataFrame:
    """Per record: partition, offset, timestamp and key and value sizes (-1 for null)."""
    recs = records.select("partition", "offset", "timestamp", "key", "value") \
                  .distinct()
    return recs.select("partition", "offset", "timestamp",
                       F.coalesce(F.octet_length("key"), F.lit(-1)).cast("int").alias("key_size"),
                       F.coalesce(F.octet_length("value"), F.lit(-1)).cast("int").alias("value_size"))


def consumer_log_lines(records: DataFrame, client: str = "client-1") -> DataFrame:
    """Each record as the console consumers print it."""
    recs = records.select("topic", "partition", "offset", "key", "value") \
                  .distinct()
    line = F.format_string(
        "client : %s , topic: %s , partition: %s , offset = %s, key = %s, value = %s",
        F.lit(client), text_or_null("topic"), F.col("partition").cast("string"),
        F.col("offset").cast("string"), text_or_null(utf8("key")), text_or_null(utf8("value")))
    return recs.select("partition", "offset", line.alias("line"))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), all six columns as stored."""
    return records.distinct().select("key", "value", *RECORD_ID, "timestamp")


def route_by_key(records: DataFrame) -> DataFrame:
    """Each key's hash partition next to the partition that stores it."""
    keys = (records.filter(F.col("key").isNotNull())
                   .select(utf8("key").alias("key_text"), "partition").distinct())
    per_key = keys.groupBy("key_text").agg(F.min("partition").alias("stored_partition"))
    h = masked_hash("key_text")
    return per_key.select(
        "key_text", h.alias("hash"),
        F.pmod(h, F.lit(3)).cast("int").alias("partition_3"),
        F.pmod(h, F.lit(6)).cast("int").alias("partition_6"),
        F.col("stored_partition").cast("int"),
        (F.pmod(h, F.lit(3)) == F.col("stored_partition")).alias("matches"))


def route_fixed(orders: DataFrame, partition: int = 1) -> DataFrame:
    """Every order sent to one fixed partition, whatever its key."""
    return orders.select(F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"), "user_name",
                         F.lit(partition).cast("int").alias("partition"))


def repartition_by_item(orders: DataFrame, partitions: int = 6) -> DataFrame:
    """Orders keep the buyer as key but move to the partition of their item's hash."""
    return orders.select(F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"), "user_name", "item_name",
                         key_partition("item_name", partitions).alias("target_partition"))


def order_json(user_name: str = "user_name", item_name: str = "item_name", ts: str = "ts",
               quantity: str = "quantity"):
    """Compact JSON of an order in the producer's field order, nulls written."""
    return F.to_json(
        F.struct(F.col(user_name).alias("userName"), F.col(item_name).alias("itemName"),
                 F.unix_millis(F.col(ts)).alias("transactionDate"),
                 F.col(quantity).alias("quantity")),
        {"ignoreNullFields": "false"})


def encode_orders(orders: DataFrame) -> DataFrame:
    """Typed orders back to keyed records: key = buyer (UTF-8), value = JSON bytes."""
    return orders.select("partition", "offset",
                         F.encode("user_name", "UTF-8").alias("key"),
                         F.encode(order_json(), "UTF-8").alias("value"))


def int32_bytes(c):
    """A count as 4 bytes, big-endian two's complement."""
    masked = (F.col(c).cast("bigint")).bitwiseAND(F.lit(4294967295))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


# Event times (epoch ms) the shop's time extractor gives records that carry
# no order time: user profiles 2015-12-11 00:00:10 UTC, item listings
# 2015-12-11 01:00:10 UTC, anything it cannot read 2015-11-10 00:00:10 UTC.
USER_RECORD_TIME_MS = 1449792010000
ITEM_RECORD_TIME_MS = 1449795610000
FALLBACK_RECORD_TIME_MS = 1447113610000


def assign_event_time(order_rows: DataFrame, user_records: DataFrame,
                      item_records: DataFrame) -> DataFrame:
    """Event time of every record of the three shop topics.

    ``order_rows`` are the order records with their decode reason
    (:func:`keyledger.operators.decode.decode_orders_with_reason`).
    """
    o = order_rows.select(F.lit("orders").alias("topic"), "partition", "offset",
                          F.when(F.col("_reason").isNull(), F.col("ts"))
                           .otherwise(F.timestamp_millis(F.lit(FALLBACK_RECORD_TIME_MS))).alias("event_time"))
    u = (user_records.select("topic", "partition", "offset").distinct()
                     .withColumn("event_time", F.timestamp_millis(F.lit(USER_RECORD_TIME_MS))))
    i = (item_records.select("topic", "partition", "offset").distinct()
                     .withColumn("event_time", F.timestamp_millis(F.lit(ITEM_RECORD_TIME_MS))))
    return o.unionByName(u).unionByName(i)
