"""Jobs that load the landing folder's CSV lines into keyed records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import sales
from keyledger.operators.enrich import enrich
from keyledger.plans import shop
from keyledger.session import scratch_path
from keyledger.sources import landing
from keyledger.sources.topics import read_upload_lines


def load_order_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_orders(read_upload_lines(spark, root))


def load_user_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_users(read_upload_lines(spark, root))


def load_product_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_items(read_upload_lines(spark, root))


def upload_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return landing.rejects(read_upload_lines(spark, root))


def _with_files(current: DataFrame, lines: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """Current profiles, replaced by the last file line of each name that has one."""
    rows = current.select(name, *fields, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))
    rows = rows.unionByName(lines.select(name, *fields, "file_name", "line_no"))
    last = F.max_by(F.struct(*fields), F.struct("file_name", "line_no"))
    return rows.groupBy(name).agg(last.alias("_l")).select(name, "_l.*")


def files_to_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Landing files published as records, then daily sales by region and category.

    The accepted lines become keyed records in one table per topic, and what
    is rejected goes to quarantine tables, all in a fresh folder under the
    shared checkpoint folder. The report counts the orders of the topic and of
    the files, with profiles as the last published lines leave them.
    """
    lines, work = read_upload_lines(spark, root), scratch_path(spark, "files_to_sales_report")
    tables = {"orders": landing.load_orders(lines), "users": landing.load_users(lines), "items": landing.load_items(lines),
              "rejected_lines": landing.rejects(lines), "rejected_profiles": shop.profile_record_rejects(spark, root),
              "rejected_orders": shop.order_record_rejects(spark, root)}
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(work, name))
    orders, users, items = (spark.read.parquet(os.path.join(work, name)) for name in ("orders", "users", "items"))
    # A file line's place takes the part of a log record's, to tell the orders apart.
    sold = shop.orders(spark, root).select("partition", "offset", "user_name", "item_name", "ts", "quantity").unionByName(
        orders.select("partition", F.col("line_no").cast("bigint").alias("offset"), "user_name", "item_name", "ts", "quantity"))
    users = _with_files(shop.current_users(spark, root), users, "name", ["address", "gender", "age"])
    items = _with_files(shop.current_products(spark, root), items, "item_name", ["address", "type", "price"])
    report = os.path.join(work, "report")
    sales.daily_totals(enrich(sold, users, items)).write.parquet(report)
    return spark.read.parquet(report)
