"""Jobs on the log records of the four topic tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyledger.operators import decode, records as rec
from keyledger.operators.erasure import erase_deleted_users as without_deleted_users
from keyledger.plans.shop import orders
from keyledger.schemas import RECORD
from keyledger.session import scratch_path
from keyledger.sources.topics import partition_scan as scan_partitions, read_topic, write_topic

ALL_TOPICS = ["orders", "users", "items", "words"]


def _all(spark: SparkSession, root: str) -> DataFrame:
    return rec.union_topics([read_topic(spark, root, t) for t in ALL_TOPICS])


def dedupe_archived_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per log record over the four topics, landed copies removed."""
    return rec.dedupe_records(_all(spark, root))


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """The users and orders topics rewritten without the users who deleted their profile.

    Writes one cleaned table per topic into a fresh folder under the shared
    checkpoint folder and returns the records of both.
    """
    work = scratch_path(spark, "erase_deleted_users")
    cleaned = without_deleted_users(read_topic(spark, root, "users"), read_topic(spark, root, "orders"))
    tables = [os.path.join(work, topic) for topic in ("users", "orders")]
    for rows, path in zip(cleaned, tables):
        write_topic(rows, path)
    return spark.read.schema(RECORD).parquet(tables[0]).unionByName(spark.read.schema(RECORD).parquet(tables[1])).select(*RECORD.fieldNames())


def partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    return rec.partition_offsets(_all(spark, root))


def partition_balance(spark: SparkSession, root: str) -> DataFrame:
    return rec.partition_balance(_all(spark, root))


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    return rec.hot_keys(_all(spark, root))


def producer_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return rec.retry_duplicates(_all(spark, root))


def partition_scan(spark: SparkSession, root: str) -> DataFrame:
    """Partitions 0 and 1 of the orders topic, with record metadata."""
    return scan_partitions(read_topic(spark, root, "orders"), [0, 1])


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return rec.delivery_report(read_topic(spark, root, "orders"))


def consumer_log_lines(spark: SparkSession, root: str, client: str = "client-1") -> DataFrame:
    return rec.consumer_log_lines(read_topic(spark, root, "orders"), client)


def route_by_key(spark: SparkSession, root: str) -> DataFrame:
    return rec.route_by_key(read_topic(spark, root, "orders"))


def route_fixed(spark: SparkSession, root: str) -> DataFrame:
    return rec.route_fixed(orders(spark, root))


def repartition_by_item(spark: SparkSession, root: str) -> DataFrame:
    return rec.repartition_by_item(orders(spark, root))


def encode_order_records(spark: SparkSession, root: str) -> DataFrame:
    return rec.encode_orders(orders(spark, root))


def assign_event_time(spark: SparkSession, root: str) -> DataFrame:
    o = decode.decode_orders_with_reason(read_topic(spark, root, "orders"))
    return rec.assign_event_time(o, read_topic(spark, root, "users"), read_topic(spark, root, "items"))
