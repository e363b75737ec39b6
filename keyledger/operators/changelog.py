"""Changelogs reduced to current tables, versions and price periods.

A profile topic is a changelog: the record with the highest offset of a key
is its current value, and a tombstone (null value) deletes the key. A key
always lives in one topic partition, so offsets order its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str, payload: list[str]) -> DataFrame:
    """The row with the highest ``order`` per non-null ``key``.

    One aggregate with ``max_by`` over a struct: map-side partial
    aggregation keeps one candidate per key per task before the shuffle, so
    a hot key costs no more than any other. Landed copies are identical, so
    they need not be removed first.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order))
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key).agg(latest.alias("_latest"))
              .select(key, "_latest.*"))


def current_users(decoded_users: DataFrame) -> DataFrame:
    """Current profile per user key, deletes applied.

    ``decoded_users`` are rows of :func:`keyledger.operators.decode.decode_users`.
    """
    latest = latest_per_key(decoded_users, "name_key", "offset",
                            ["address", "gender", "age", "record_ts", "partition", "offset", "deleted"])
    return latest.filter(~F.col("deleted")).select(
        F.col("name_key").alias("name"), "address", "gender",
        F.coalesce(F.col("age"), F.lit(0)).cast("int").alias("age"),
        F.col("record_ts").alias("updated_at"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def current_items(decoded_items: DataFrame) -> DataFrame:
    """Current listing per item key, delistings applied."""
    latest = latest_per_key(decoded_items, "item_key", "offset",
                            ["address", "type", "price", "record_ts", "partition", "offset", "deleted"])
    return latest.filter(~F.col("deleted")).select(
        F.col("item_key").alias("item_name"), "address", "type",
        F.coalesce(F.col("price"), F.lit(0.0)).cast("double").alias("price"),
        F.col("record_ts").alias("updated_at"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def _same(cols: list[str], w) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.lag(c).over(w))
    return cond


def user_versions(decoded_users: DataFrame) -> DataFrame:
    """Profile versions with validity intervals (a type-2 history).

    A record opens a version unless the previous record of the key is a
    live profile with equal fields; a version closes at the next record
    that opens a version or deletes the key. Records of a key are few, so
    the per-key window stays small; its sort spills if a key is large.
    """
    d = decoded_users.filter(F.col("name_key").isNotNull())
    w = Window.partitionBy("name_key").orderBy("offset")
    prev_deleted = F.lag("deleted").over(w)
    opens = (~F.col("deleted")) & (prev_deleted.isNull() | prev_deleted
                                   | ~_same(["name", "address", "gender", "age"], w))
    events = d.withColumn("_opens", opens).filter(F.col("_opens") | F.col("deleted"))
    valid_to = F.lead("record_ts").over(w)
    return (events.withColumn("valid_to", valid_to)
                  .filter(F.col("_opens"))
                  .select(F.col("name_key").alias("name"), "address", "gender",
                          F.coalesce(F.col("age"), F.lit(0)).cast("int").alias("age"),
                          F.col("record_ts").alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().alias("is_current"),
                          F.col("offset").alias("source_offset")))


def price_history(decoded_items: DataFrame) -> DataFrame:
    """Price periods per item, each with the price of the period before it.

    A live record starts a period when no period is open or its price
    differs from the open one; a delisting closes the open period.
    """
    d = decoded_items.filter(F.col("item_key").isNotNull())
    w = Window.partitionBy("item_key").orderBy("offset")
    prev_deleted = F.lag("deleted").over(w)
    starts = (~F.col("deleted")) & (prev_deleted.isNull() | prev_deleted
                                    | ~F.col("price").eqNullSafe(F.lag("price").over(w)))
    events = d.withColumn("_starts", starts).filter(F.col("_starts") | F.col("deleted"))
    periods = (events.withColumn("valid_to", F.lead("record_ts").over(w))
                     .filter(F.col("_starts")))
    return periods.select(
        F.col("item_key").alias("item_name"), "price",
        F.lag("price").over(w).alias("previous_price"),
        F.col("record_ts").alias("valid_from"), "valid_to",
        F.col("offset").alias("source_offset"))
