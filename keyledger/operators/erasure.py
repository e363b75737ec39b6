"""Erasing deleted users from archived topics.

A users topic keeps every profile a user ever had, and the orders topic
names them too. Once the last record of a user is a delete, both topics can
be rewritten without that user. The delete itself stays, so that readers
which still hold the profile drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators import changelog, decode
from keyledger.schemas import RECORD
from keyledger.sources.topics import distinct_records, utf8


def erase_deleted_users(users: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users and orders records without those of deleted users, copies removed.

    A user is deleted if their last decodable record is a tombstone; one that
    was created again is not. Their users records go, undecodable ones too,
    except that tombstone. Their orders go by key or by the buyer named in
    the value. Erasing again changes nothing.

    Names of deleted users are joined, not collected: they grow with the data,
    and adaptive execution broadcasts them while they are few.
    """
    last = changelog.latest_per_key(decode.decode_users(users, dedupe=False), "name_key", "offset",
                                    ["partition", "offset", "deleted"])
    gone = last.filter("deleted").select(F.col("name_key").alias("_name"), F.col("partition").alias("_partition"),
                                         F.col("offset").alias("_offset"))
    is_last = (F.col("partition") == F.col("_partition")) & (F.col("offset") == F.col("_offset"))
    kept_users = users.join(gone, (utf8("key") == F.col("_name")) & ~is_last, "left_anti")

    names, columns = gone.select("_name"), RECORD.fieldNames()
    buyer = F.when(F.col("_reason").isNull(), F.col("_f_userName")).alias("_buyer")
    named = decode.emit_rows(decode.decode_json(orders, decode.ORDER_SPEC), F.lit(True), *columns, buyer)
    kept_orders = (named.join(names, utf8("key") == F.col("_name"), "left_anti")
                        .join(names, F.col("_buyer") == F.col("_name"), "left_anti"))
    return distinct_records(kept_users.select(*columns)), distinct_records(kept_orders.select(*columns))
