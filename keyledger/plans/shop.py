"""Shop jobs over a folder of tables (``<root>/<table>.parquet``).

Each function takes ``(spark, root)`` and returns a lazy DataFrame; nothing
runs until the caller acts on it. Shared inputs (decoded orders, current
tables, enriched orders) are built by the small helpers at the top, so every
job states its plan from the same pieces and Catalyst prunes what a job does
not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators import changelog, decode, enrich as enr, sales
from keyledger.operators.affinity import bought_together
from keyledger.operators.restock import restocks
from keyledger.sources.topics import read_topic


def orders(spark: SparkSession, root: str, near: str | None = None) -> DataFrame:
    return decode.decode_orders(read_topic(spark, root, "orders"), near=near)


def decoded_users(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    return decode.decode_users(read_topic(spark, root, "users"), dedupe=dedupe)


def decoded_items(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    return decode.decode_items(read_topic(spark, root, "items"), dedupe=dedupe)


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """Current profile per user: the changelog reduced, deletes applied."""
    # The latest-per-key reduction tolerates landed copies, so the decode
    # skips its de-duplicating shuffle here.
    return changelog.current_users(decoded_users(spark, root, dedupe=False))


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """Current listing per item: the changelog reduced, delistings applied."""
    return changelog.current_items(decoded_items(spark, root, dedupe=False))


def enriched_orders(spark: SparkSession, root: str, near: str | None = None) -> DataFrame:
    """Every order with its buyer's current profile and item's current listing."""
    return enr.enrich(orders(spark, root, near), current_users(spark, root),
                      current_products(spark, root), keep=("hour",) if near else ())


def local_sales_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Amount by buyer gender over orders shipped within the buyer's region."""
    return sales.amount_by_gender(sales.same_region(enriched_orders(spark, root)))


def sales_by_region_gender(spark: SparkSession, root: str) -> DataFrame:
    """Order count, quantity and amount by buyer region and gender."""
    return sales.totals_by_region_gender(enriched_orders(spark, root))


def decode_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders, one per accepted record of the orders topic."""
    return orders(spark, root)


def order_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Order records whose value cannot be decoded, with the reason."""
    return decode.order_rejects(read_topic(spark, root, "orders"))


def decode_user_records(spark: SparkSession, root: str) -> DataFrame:
    return decoded_users(spark, root)


def decode_product_records(spark: SparkSession, root: str) -> DataFrame:
    return decoded_items(spark, root)


def profile_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """User and item records whose value cannot be decoded, with the reason."""
    bad = [decode.profile_rejects(read_topic(spark, root, topic), spec).select(F.lit(topic).alias("topic"), "*")
           for topic, spec in (("users", decode.USER_SPEC), ("items", decode.ITEM_SPEC))]
    return bad[0].unionByName(bad[1])


def user_versions(spark: SparkSession, root: str) -> DataFrame:
    """Profile versions with validity intervals."""
    return changelog.user_versions(decoded_users(spark, root))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price periods per item with the previous period's price."""
    return changelog.price_history(decoded_items(spark, root))


def enrich_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the profile and listing current at each order's own time."""
    e = enr.enrich_as_of(orders(spark, root), decoded_users(spark, root), decoded_items(spark, root))
    return e.select(*enr.ENRICHED_COLUMNS)


def same_region_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.same_region(enriched_orders(spark, root))


def young_buyer_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.young_buyers(enriched_orders(spark, root))


def sales_by_region_gender_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Region and gender totals with the profile and price of each order's time."""
    e = enr.enrich_as_of(orders(spark, root), decoded_users(spark, root), decoded_items(spark, root))
    return sales.totals_by_region_gender(e.filter(F.col("user_found")))


def item_restocks(spark: SparkSession, root: str) -> DataFrame:
    """When each item's stock ran low and was refilled, by its orders in time order."""
    return restocks(orders(spark, root, near="item_name"), hour="hour")


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each item, the ten items that share most of its buyers."""
    return bought_together(orders(spark, root))


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.orphan_orders(orders(spark, root), current_users(spark, root),
                               current_products(spark, root))


def item_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.item_totals(orders(spark, root), current_products(spark, root))


def distinct_buyers_per_item(spark: SparkSession, root: str) -> DataFrame:
    return sales.distinct_buyers(orders(spark, root))


def approx_distinct_buyers_per_item(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of each item's distinct buyers."""
    from keyledger.operators.sketches import approx_distinct
    o = orders(spark, root).filter(F.col("item_name").isNotNull())
    return approx_distinct(o, ["item_name"], "user_name", out="buyers_est")


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of order amount per item category."""
    from keyledger.operators.sketches import approx_quantiles
    e = enriched_orders(spark, root).filter(F.col("item_address").isNotNull()
                                            & F.col("item_type").isNotNull())
    q = approx_quantiles(e, ["item_type"], "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select(F.col("item_type").alias("type"), F.col("_n").alias("orders"), "p50", "p90", "p99")


def ingest_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay percentiles from order time to log time, per partition."""
    from keyledger.operators.sketches import approx_quantiles
    o = orders(spark, root).withColumn("delay_ms", F.unix_millis("record_ts") - F.unix_millis("ts"))
    q = approx_quantiles(o, ["partition"], "delay_ms", [0.5, 0.99, 0.999], ["p50_ms", "p99_ms", "p999_ms"],
                         accuracy=100_000)
    mx = o.groupBy("partition").agg(F.max("delay_ms").alias("max_delay_ms"))
    return q.join(mx, "partition").select("partition", F.col("_n").alias("orders"), "max_delay_ms",
                                          "p50_ms", "p99_ms", "p999_ms")


def category_item_totals(spark: SparkSession, root: str) -> DataFrame:
    t = sales.category_item_totals(young_buyer_orders(spark, root))
    return t.select("type", "item_name", "order_count", "total_quantity",
                    "amount")


def category_rank_all_time(spark: SparkSession, root: str) -> DataFrame:
    """Items of each category ranked by accumulated amount (exact ties by name)."""
    t = sales.category_item_totals(young_buyer_orders(spark, root))
    r = sales.rank_items(t, current_products(spark, root), ["type"], ["amount", "_exact"], "item_name")
    return r.select("type", "item_name", "amount", F.col("rank").cast("int"))


def last_order_by_item(spark: SparkSession, root: str) -> DataFrame:
    return sales.last_order_by_item(orders(spark, root))


HOUR_MS = 3_600_000


def _ranking(spark: SparkSession, root: str, size_ms: int, hop_ms: int, method: str = "auto") -> DataFrame:
    from keyledger.operators.windows import sliding_ranking, sliding_sales, usual_method, window_bounds
    young = (young_buyer_orders(spark, root).filter(F.col("item_type").isNotNull())
             .withColumnRenamed("item_type", "type"))
    large, keys = sales.large_categories(current_products(spark, root)), ["type", "item_name"]
    usual = young.filter(~F.col("type").isin(large)) if large else young
    if method == "auto":
        method = usual_method(size_ms, hop_ms)

    def shown(ranked: DataFrame) -> DataFrame:
        return ranked.select(*window_bounds(F.col("window_ms"), size_ms), "type", "item_name",
                             F.timestamp_micros("last_us").alias("last_ts"),
                             F.col("last_qty").alias("last_quantity"),
                             F.col("qty").alias("total_quantity"), "price", "amount",
                             F.col("rank").cast("int"))

    if method == "panes":
        ranked = shown(sliding_ranking(usual, *keys, size_ms, hop_ms))
    else:
        w = sliding_sales(usual, keys, size_ms, hop_ms, method)
        ranked = shown(sales.rank_within(w, ["type", "window_ms"], ["amount", "exact"], "item_name"))
    if large:
        w = sliding_sales(young.filter(F.col("type").isin(large)), keys, size_ms, hop_ms, method)
        ranked = ranked.unionByName(shown(sales.rank_by_ranges(w, ["type", "window_ms"], ["amount", "exact"], "item_name")))
    return ranked


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Items ranked by amount per category in 1 h windows sliding every 5 s (buyers 18-35)."""
    return _ranking(spark, root, HOUR_MS, 5_000)


def category_ranking_daily(spark: SparkSession, root: str) -> DataFrame:
    """Items ranked by amount per category in 1-day windows every 6 h (buyers 18-35)."""
    return _ranking(spark, root, 24 * HOUR_MS, 6 * HOUR_MS)


def hopping_item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per item: amount and latest order in 1 h windows sliding every 5 s, all buyers."""
    from keyledger.operators.windows import sliding_sales, window_bounds
    e = enriched_orders(spark, root).filter(F.col("item_address").isNotNull())
    w = sliding_sales(e, ["item_name", "item_type"], HOUR_MS, 5_000)
    return w.select(*window_bounds(F.col("window_ms"), HOUR_MS), "item_name",
                    F.col("item_type").alias("type"),
                    "amount",
                    F.col("qty").alias("total_quantity"),
                    F.timestamp_micros("last_us").alias("last_ts"),
                    F.col("last_qty").alias("last_quantity"))


def top3_items_per_category_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling items per category and clock hour."""
    from keyledger.operators.windows import tumbling_start, window_bounds
    e = (enriched_orders(spark, root)
         .filter(F.col("item_address").isNotNull() & F.col("item_type").isNotNull()))
    t = (e.withColumn("_start", tumbling_start("ts", HOUR_MS))
          .groupBy("_start", "item_type", "item_name").agg(enr.amount_sum().alias("amount"), F.sum(enr.exact_amount()).alias("_exact")))
    r = sales.rank_within(t, ["_start", "item_type"], ["amount", "_exact"], "item_name", limit=3)
    return r.select(*window_bounds(F.col("_start"), HOUR_MS), F.col("item_type").alias("type"),
                    F.col("rank").cast("int"), "item_name", "amount")


def hourly_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Order count and amount per buyer region and clock hour."""
    from keyledger.operators.windows import tumbling_start, window_bounds
    e = enriched_orders(spark, root).filter(F.col("user_address").isNotNull())
    t = (e.withColumn("_start", tumbling_start("ts", HOUR_MS))
          .groupBy("_start", "user_address")
          .agg(F.count(F.lit(1)).alias("order_count"), enr.amount_sum().alias("amount")))
    return t.select(*window_bounds(F.col("_start"), HOUR_MS), "user_address", "order_count", "amount")


def running_user_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's orders folded in time order into running spend and count.

    The fold is a chunked prefix scan: a buyer's orders are scanned per hour
    and each hour adds the totals of the buyer's earlier hours, so the
    reseller account that places a tenth of all orders is spread over many
    tasks. Money is folded as exact decimals.
    """
    from keyledger.operators.prefix import prefix_scan
    e = (enriched_orders(spark, root, near="user_name").filter(F.col("user_name").isNotNull())
         .select("partition", "offset", "user_name", "ts", "hour", "amount",
                 enr.exact_amount().alias("_exact"), F.coalesce(enr.amount_beyond(), F.lit(0.0)).alias("_beyond")))
    s = prefix_scan(e, "user_name", ["ts", "partition", "offset"], F.col("hour"),
                    [("_run", "sum", "_exact"), ("_over", "sum", "_beyond"), ("running_orders", "count", "_exact")], small_chunks=True)
    return s.select("partition", "offset", "user_name", "ts", "amount",
                    (F.col("_run").cast("double") + F.col("_over")).alias("running_amount"),
                    F.col("running_orders").cast("bigint"))


def late_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders that arrive after later orders of their partition.

    ``max_seen_ts`` is a running maximum over the partition's earlier
    offsets. A topic partition is a third of the topic, far too much for one
    task, so the scan runs per range of 65,536 offsets and carries the
    maximum of earlier ranges.
    """
    from keyledger.operators.prefix import prefix_scan
    o = orders(spark, root).select("partition", "offset", "ts", F.unix_micros("ts").alias("_us"))
    s = prefix_scan(o, "partition", ["offset"], F.floor(F.col("offset") / 65536),
                    [("_max_us", "max", "_us")], inclusive=False)
    late = s.filter(F.col("_max_us") > F.col("_us"))
    lateness = F.floor((F.col("_max_us") - F.col("_us")) / 1000).cast("bigint")
    return late.select("partition", "offset", "ts", F.timestamp_micros("_max_us").alias("max_seen_ts"),
                       lateness.alias("lateness_ms"), (lateness > 86_400_000).alias("beyond_retention"))


def sales_revision_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of the running gender totals, in log order.

    Orders count in the order they reached the log (record time, then
    partition and offset); each same-region order revises its buyer
    gender's total. One row per revision: the order that caused it, the
    revision number within the gender, the total after it, and the record
    the job publishes (key = gender, value = the total as text) with the
    console line '<gender>-<total>'. The running totals are a chunked
    prefix scan, so a gender's revisions spread over many tasks.
    """
    from keyledger.functions.text import jvm_double
    from keyledger.operators.prefix import prefix_scan
    o = orders(spark, root)
    e = enr.enrich(o, current_users(spark, root), current_products(spark, root), keep=("record_ts",))
    local = (sales.same_region(e).filter(F.col("gender").isNotNull())
             .select("gender", "partition", "offset", "record_ts",
                     enr.exact_amount().alias("_exact"), F.coalesce(enr.amount_beyond(), F.lit(0.0)).alias("_beyond")))
    s = prefix_scan(local, "gender", ["record_ts", "partition", "offset"], F.date_trunc("hour", "record_ts"),
                    [("_total", "sum", "_exact"), ("_over", "sum", "_beyond"), ("revision", "count", "_exact")])
    total = F.col("_total").cast("double") + F.col("_over")
    return s.select("gender", F.col("revision").cast("bigint"), "partition", "offset", "record_ts",
                    total.alias("amount"), F.col("gender").alias("key"), jvm_double(total).alias("value"),
                    F.concat(F.col("gender"), F.lit("-"), jvm_double(total)).alias("line"))


def sales_by_price_period(spark: SparkSession, root: str) -> DataFrame:
    """What each item sold in each of its price periods."""
    return sales.totals_by_price_period(orders(spark, root), product_price_history(spark, root))


def late_order_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """How orders that arrive after their day's end change that day's category ranking."""
    e = enr.enrich(orders(spark, root), current_users(spark, root), current_products(spark, root), keep=("record_ts",))
    return sales.late_rank_changes(sales.young_buyers(e, keep=("record_ts",)))
