"""Sales totals over enriched orders.

Amounts are summed as exact decimals (``quantity x price``) and cast to
double once, so totals and ties do not depend on row order. Each total is a
single aggregate: map-side partial aggregation collapses hot keys (a few
genders, a reseller, a best-selling item) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.operators.enrich import MONEY, amount_beyond, amount_sum, exact_amount
from keyledger.session import scratch_path

DAY_MS = 86_400_000
LARGE_CATEGORY = 100_000  # items from which a category is ranked by many tasks


def same_region(enriched: DataFrame) -> DataFrame:
    """Orders whose buyer lives exactly where the item ships from."""
    return enriched.filter(F.col("user_address").isNotNull()
                           & (F.col("user_address") == F.col("item_address")))


def young_buyers(enriched: DataFrame, lo: int = 18, hi: int = 35, keep: tuple[str, ...] = ()) -> DataFrame:
    """Orders of buyers aged lo..hi (inclusive) for known items with an address."""
    return (enriched.filter(F.col("age").between(lo, hi) & F.col("item_address").isNotNull())
                    .select("partition", "offset", "item_name", "item_type", "ts", "quantity",
                            "item_price", "amount", *keep))


def amount_by_gender(local_orders: DataFrame) -> DataFrame:
    """Total amount per gender; a null gender is not a group."""
    return (local_orders.filter(F.col("gender").isNotNull())
                        .groupBy("gender").agg(amount_sum().alias("amount")))


def totals_by_region_gender(enriched: DataFrame) -> DataFrame:
    """Count, quantity and amount per (buyer address, gender).

    Unknown items count at amount 0; a null gender is a group of its own.
    One aggregate computes all three totals in one pass.
    """
    return (enriched.filter(F.col("user_address").isNotNull())
                    .groupBy("user_address", "gender")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.sum("quantity").cast("bigint").alias("sum_qty"),
                         amount_sum().alias("amount")))


def item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per ordered item: order count, quantity, amount at the current price.

    Orders are aggregated per item first and joined with the listing after,
    so the join sees one row per item instead of one per order.
    """
    per_item = (orders.filter(F.col("item_name").isNotNull())
                      .groupBy("item_name")
                      .agg(F.count(F.lit(1)).alias("order_count"),
                           F.sum("quantity").cast("bigint").alias("total_quantity")))
    listing = items.select(F.col("item_name").alias("_i"), F.col("price").alias("_p"))
    j = per_item.join(listing, per_item["item_name"] == listing["_i"], "left")
    return j.select("item_name", "order_count", "total_quantity", amount_at("total_quantity", "_p").alias("amount"),
                    F.col("_i").isNotNull().alias("known"))


def amount_at(quantity: str, price: str) -> Column:
    """Amount of a quantity sum at one price, exact before it becomes a double; a null price counts as 0."""
    exact = F.col(quantity).cast("decimal(20,0)") * F.coalesce(price, F.lit(0.0)).try_cast(MONEY)
    return F.coalesce(exact.cast("double"), F.col(quantity) * F.col(price))


def category_item_totals(young: DataFrame) -> DataFrame:
    """Accumulated amount per (category, item) over the whole period, ``_exact`` for ties."""
    return (young.filter(F.col("item_type").isNotNull())
                 .groupBy(F.col("item_type").alias("type"), "item_name")
                 .agg(F.count(F.lit(1)).alias("order_count"),
                      F.sum("quantity").cast("bigint").alias("total_quantity"),
                      amount_sum().alias("amount"), F.sum(exact_amount()).alias("_exact")))


def rank_within(df: DataFrame, group: list[str], amounts: list[str], name_col: str,
                rank_col: str = "rank", limit: int | None = None) -> DataFrame:
    """1-based distinct rank within each group: amounts descending, then name.

    Names compare by code point (Spark compares strings byte-wise in UTF-8,
    which orders code points the same way). With ``limit`` the top rows per
    group are kept; Spark plans that as a per-group limit before the sort.
    """
    w = Window.partitionBy(*group).orderBy(*(F.col(c).desc() for c in amounts), F.col(name_col).asc())
    out = df.withColumn(rank_col, F.row_number().over(w))
    if limit is not None:
        out = out.filter(F.col(rank_col) <= limit)
    return out


def rank_by_ranges(df: DataFrame, group: list[str], amounts: list[str], name_col: str, rank_col: str = "rank") -> DataFrame:
    """The ranks of :func:`rank_within`, for groups that are too large for one task.

    The rows are sorted over all tasks, each holding one range of the order,
    and written once with their place in it. A group that runs over several
    ranges starts, in each, after the rows that it has in the ones before.
    """
    spark, order = df.sparkSession, [*group, *(F.col(c).desc() for c in amounts), name_col]
    path = scratch_path(spark, "ranked-ranges")
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    starts = placed.groupBy(*group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*(F.col(c).alias(f"_g_{c}") for c in group), F.col("_range").alias("_r"),
                           (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group]
    return placed.join(starts, [*same, F.col("_range") == F.col("_r")]).select(
        *df.columns, (F.col("_at") + F.col("_shift")).alias(rank_col))


def rank_items(df: DataFrame, items: DataFrame, group: list[str], amounts: list[str], name_col: str) -> DataFrame:
    """Items ranked within ``group``, which includes their category ``type``.

    Categories with more than ``LARGE_CATEGORY`` items in the listing ``items``
    are ranked by ranges; there is one at most for so many items.
    """
    large = large_categories(items)
    if not large:
        return rank_within(df, group, amounts, name_col)
    return rank_within(df.filter(~F.col("type").isin(large)), group, amounts, name_col).unionByName(
        rank_by_ranges(df.filter(F.col("type").isin(large)), group, amounts, name_col))


def large_categories(items: DataFrame) -> list[str]:
    counts = items.filter(F.col("type").isNotNull()).groupBy("type").count()
    return [r["type"] for r in counts.filter(F.col("count") > LARGE_CATEGORY).collect()]


def last_order_by_item(orders: DataFrame) -> DataFrame:
    """Per item, the fields of the order with the latest ts.

    Ties go to the higher partition, then the higher offset; ``max_by`` on
    that ordering is a partial aggregate, so arrival order does not matter.
    """
    order_key = F.struct("ts", "partition", "offset")
    last = F.max_by(F.struct("ts", "quantity", "user_name", "partition", "offset"), order_key)
    return (orders.filter(F.col("item_name").isNotNull())
                  .groupBy("item_name").agg(last.alias("_l"))
                  .select("item_name", F.col("_l.ts").alias("last_ts"),
                          F.col("_l.quantity").alias("last_quantity"),
                          F.col("_l.user_name").alias("last_user"),
                          F.col("_l.partition").alias("last_partition"),
                          F.col("_l.offset").alias("last_offset")))


def distinct_buyers(orders: DataFrame) -> DataFrame:
    """Exact distinct buyers and order count per item.

    Counted as two aggregates: (item, buyer) pairs first, then per item, so
    no task holds an item's whole buyer set.
    """
    pairs = (orders.filter(F.col("item_name").isNotNull())
                   .groupBy("item_name", "user_name").agg(F.count(F.lit(1)).alias("_n")))
    return pairs.groupBy("item_name").agg(
        F.count("user_name").alias("buyers"), F.sum("_n").cast("bigint").alias("orders"))


def orphan_orders(orders: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose buyer or item has no current row."""
    u = users.select(F.col("name").alias("_u"))
    i = items.select(F.col("item_name").alias("_i"))
    j = (orders.join(u, orders["user_name"] == u["_u"], "left")
               .join(i, orders["item_name"] == i["_i"], "left"))
    return (j.select("partition", "offset", "user_name", "item_name", "ts",
                     F.col("_u").isNull().alias("missing_user"),
                     F.col("_i").isNull().alias("missing_item"))
             .filter(F.col("missing_user") | F.col("missing_item")))


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(F.col(ts)) / DAY_MS).cast("int"))


def totals_by_price_period(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Each price period of an item with the totals of the orders placed in it.

    Orders meet the few periods of their own item, are summed per period, and
    the sums are joined back, so that periods without orders stay with zeros.
    """
    p = periods.select(F.col("item_name").alias("_item"), "source_offset", "valid_from", "valid_to")
    held = ((orders["item_name"] == p["_item"]) & (orders["ts"] >= p["valid_from"])
            & (p["valid_to"].isNull() | (orders["ts"] < p["valid_to"])))
    sums = orders.join(p, held).groupBy(F.col("_item").alias("item_name"), "source_offset").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").cast("bigint").alias("_q"))
    quantity = F.coalesce("_q", F.lit(0)).cast("bigint")
    return periods.join(sums, ["item_name", "source_offset"], "left").withColumn("total_quantity", quantity).select(
        "item_name", "source_offset", "price", "previous_price", "valid_from", "valid_to",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("order_count"), "total_quantity",
        amount_at("total_quantity", "price").alias("amount"))


def late_rank_changes(young: DataFrame) -> DataFrame:
    """Items whose daily amount or rank differs once late orders are counted.

    ``young`` carries ``record_ts``. An order is late when it reached the log
    after its UTC day had ended. Both rankings come from one aggregate; an
    item with late orders only has no amount and no rank at the day's close.
    """
    closes = (F.floor(F.unix_millis("ts") / DAY_MS) + 1) * DAY_MS
    in_time = F.unix_millis("record_ts") < closes
    t = (young.filter(F.col("item_type").isNotNull())
              .groupBy(utc_day("ts").alias("day"), F.col("item_type").alias("type"), "item_name")
              .agg(F.sum(F.when(in_time, exact_amount())).alias("_close"), F.sum(exact_amount()).alias("_final"),
                   F.sum(F.when(in_time, F.coalesce(amount_beyond(), F.lit(0.0)))).alias("_close_beyond"),
                   F.sum(F.coalesce(amount_beyond(), F.lit(0.0))).alias("_final_beyond")))
    close, final = F.col("_close").cast("double") + F.col("_close_beyond"), F.col("_final").cast("double") + F.col("_final_beyond")
    t = t.withColumns({"close_amount": close, "final_amount": final})
    # Items without an amount at the close sort last, so they shift no rank.
    r = rank_within(rank_within(t, ["day", "type"], ["close_amount", "_close"], "item_name", "_at_close"),
                    ["day", "type"], ["final_amount", "_final"], "item_name", "_at_last")
    close_rank = F.when(F.col("_close").isNotNull(), F.col("_at_close")).cast("int")
    changed = ~F.col("_close").eqNullSafe(F.col("_final")) | ~F.col("_close_beyond").eqNullSafe(F.col("_final_beyond"))
    return r.filter(changed | (F.col("_at_close") != F.col("_at_last"))).select(
        "day", "type", "item_name", "close_amount", close_rank.alias("close_rank"),
        "final_amount", F.col("_at_last").cast("int").alias("final_rank"))


def daily_totals(enriched: DataFrame) -> DataFrame:
    """Count, quantity and amount per UTC day, buyer region and item category."""
    return (enriched.filter(F.col("user_address").isNotNull())
                    .groupBy(utc_day("ts").alias("sales_date"), "user_address", F.col("item_type").alias("type"))
                    .agg(F.count(F.lit(1)).alias("order_count"), F.sum("quantity").cast("bigint").alias("sum_qty"),
                         amount_sum().alias("amount")))
