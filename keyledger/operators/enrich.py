"""Order enrichment with buyer profiles and item listings.

Both lookups are left outer equi-joins on the exact name (case-sensitive, no
trimming; a null name never matches). Catalyst chooses the join strategy;
adaptive execution turns a side into a broadcast only when its measured
size is under the broadcast threshold, and splits the partitions of hot
keys (a reseller placing a tenth of all orders, an item drawing 4%) when a
sort-merge join is kept. A missing user gives null address and gender and
age 0; a missing item gives null address and type and price 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Prices are decimals of up to 17 digits before the point and 10 after it, so
# that a price times a quantity is exact in 38 digits. Sums are cast to double
# once at the end and do not depend on row order. Larger prices, which doubles
# hold to 16 digits only, are summed as doubles.
MONEY = "decimal(27,10)"

ENRICHED_COLUMNS = ["partition", "offset", "user_name", "item_name", "ts", "quantity",
                    "user_address", "gender", "age", "item_address", "item_type",
                    "item_price", "amount"]


def exact_amount(quantity: str = "quantity", price: str = "item_price") -> Column:
    """quantity x price as an exact decimal, for sums and exact ties; 0 at a price that has none."""
    return F.col(quantity).cast("decimal(10,0)") * F.coalesce(F.col(price).try_cast(MONEY), F.lit(0).cast(MONEY))


def amount_beyond(quantity: str = "quantity", price: str = "item_price") -> Column:
    """quantity x price where the price is too large for an exact decimal, else null."""
    return F.when(F.col(price).try_cast(MONEY).isNull(), F.col(quantity) * F.col(price))


def amount_sum(quantity: str = "quantity", price: str = "item_price") -> Column:
    """Sum of quantity x price as a double."""
    return F.sum(exact_amount(quantity, price)).cast("double") + F.coalesce(F.sum(amount_beyond(quantity, price)), F.lit(0.0))


def enrich(orders: DataFrame, users: DataFrame, items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every order with its buyer's profile and its item's listing.

    ``users`` and ``items`` are current tables (name, address, gender, age)
    and (item_name, address, type, price). No order is dropped or repeated:
    both tables have one row per name. ``keep`` names order columns to carry
    along besides the usual ones.
    """
    u = users.select(F.col("name").alias("_u_name"), F.col("address").alias("user_address"),
                     "gender", F.col("age").alias("_u_age"))
    i = items.select(F.col("item_name").alias("_i_name"), F.col("address").alias("item_address"),
                     F.col("type").alias("item_type"), F.col("price").alias("_i_price"))
    j = (orders.join(u, orders["user_name"] == u["_u_name"], "left")
               .join(i, orders["item_name"] == i["_i_name"], "left"))
    return j.select(
        "partition", "offset", *keep, "user_name", "item_name", "ts", "quantity",
        "user_address", "gender",
        F.when(F.col("_u_name").isNull(), F.lit(0)).otherwise(F.coalesce("_u_age", F.lit(0))).cast("int").alias("age"),
        "item_address", "item_type",
        F.when(F.col("_i_name").isNull(), F.lit(0.0)).otherwise(F.coalesce("_i_price", F.lit(0.0))).cast("double").alias("item_price"),
    ).withColumn("amount", (F.col("quantity") * F.col("item_price")).cast("double"))


def version_intervals(versions: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of each changelog record.

    Records of a key are ordered by record time, then offset; a record is
    current from its own time until the next record's time. Of records with
    equal times only the highest offset keeps a non-empty interval, so it
    wins. A delete is kept as an interval that hides the key.
    """
    w = Window.partitionBy(key).orderBy("record_ts", "offset")
    return versions.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_v_key"), F.col("record_ts").alias("_v_from"),
        F.lead("record_ts").over(w).alias("_v_to"), F.col("deleted").alias("_v_deleted"),
        *[F.col(f).alias(f"_v_{f}") for f in fields])


def _as_of(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
           fields: list[str], prefix: str) -> DataFrame:
    """Attach to each fact the version of its key current at the fact's ts.

    An equi-join on the key with a range condition on time: each fact meets
    only the few versions of its own key and keeps the one whose interval
    holds its ts. A hot key on the fact side is split by adaptive skew-join
    handling; no window gathers a key's facts into one task.
    """
    iv = version_intervals(versions, version_key, fields)
    cond = ((facts[fact_key] == iv["_v_key"]) & (facts["ts"] >= iv["_v_from"])
            & (iv["_v_to"].isNull() | (facts["ts"] < iv["_v_to"])))
    j = facts.join(iv, cond, "left")
    live = F.col("_v_key").isNotNull() & ~F.col("_v_deleted")
    cols = [F.when(live, F.col(f"_v_{f}")).alias(f"{prefix}{f}") for f in fields]
    return j.select(*facts.columns, live.alias(f"{prefix}found"), *cols)


def enrich_as_of(orders: DataFrame, user_versions: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Every order with the profile and listing current at the order's time.

    ``user_versions`` and ``item_versions`` are the decoded changelogs
    (one row per kept record, deletes flagged). For each order and lookup
    key the latest record with record time at or before the order's ts
    wins, the higher offset among equal times; a delete or no record is a
    miss. Later changes never revise an order. A null name never matches.
    """
    base = orders.select("partition", "offset", "user_name", "item_name", "ts", "quantity")
    step1 = _as_of(base, user_versions, "user_name", "name_key", ["address", "gender", "age"], "_u_")
    step2 = _as_of(step1, item_versions, "item_name", "item_key", ["address", "type", "price"], "_i_")
    return step2.select(
        "partition", "offset", "user_name", "item_name", "ts", "quantity",
        F.col("_u_address").alias("user_address"), F.col("_u_gender").alias("gender"),
        F.when(F.col("_u_found"), F.coalesce("_u_age", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("age"),
        F.col("_i_address").alias("item_address"), F.col("_i_type").alias("item_type"),
        F.when(F.col("_i_found"), F.coalesce("_i_price", F.lit(0.0))).otherwise(F.lit(0.0)).cast("double").alias("item_price"),
        F.col("_u_found").alias("user_found"), F.col("_i_found").alias("item_found"),
    ).withColumn("amount", (F.col("quantity") * F.col("item_price")).cast("double"))
