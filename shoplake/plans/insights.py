"""Questions across layers: retention, sessions, funnels, search quality,
products bought together and row history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import config
from shoplake.functions.times import day_of_millis, now_millis, parse_datetime
from shoplake.operators import dimensions as dim_ops
from shoplake.operators import keywords as kw
from shoplake.operators import logs as log_ops
from shoplake.operators import recommendations, visits
from shoplake.plans import common, stats
from shoplake.sources import tables
from shoplake.sources.changes import normalize_changes
from shoplake.sources.sinks import write_stats

DAY_MS = 86_400_000


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the devices first seen on a day, how many visited again on each
    later day."""
    daily = visits.daily_visits(common.Layers(spark, base, store=False).pages()).select("mid", "visit_date")
    cohorts = daily.withColumn("cohort_day", F.min("visit_date").over(Window.partitionBy("mid")))
    active = (cohorts.groupBy("cohort_day", F.date_diff("visit_date", "cohort_day").alias("day_offset"))
              .agg(F.count("*").alias("active")))
    # Every device of a cohort is active on the cohort's own day.
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return (active.withColumn("devices", size)
            .select("cohort_day", "day_offset", "devices", "active",
                    (F.col("active") / F.col("devices")).alias("retention")))


def visit_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Visits of each device: start, end, pages in order, dwell time and
    whether payment was reached."""
    return visits.visit_sessions(common.Layers(spark, base, store=False).pages())


def keyword_conversion(spark: SparkSession, base: str) -> DataFrame:
    """How many searches with a keyword led to a product view and to payment
    before the visit's next search."""
    layers = common.Layers(spark, base)
    search = (F.col("last_page_id") == "search") & F.col("item").isNotNull()
    after = visits.with_last_mark(layers.pages(), log_ops.is_entry() | search)
    later = F.col("line_id") != F.col("mark.line_id")
    led = (after.where(F.col("mark").isNotNull()).groupBy(F.col("mark.line_id").alias("line_id"))
           .agg(F.coalesce(F.max(later & (F.col("page_id") == "good_detail")), F.lit(False)).alias("viewed"),
                F.coalesce(F.max(later & (F.col("page_id") == "payment")), F.lit(False)).alias("paid")))
    words = kw.keyword_counts(layers.search_terms(), "full_word", layers.words(), ["line_id"])
    return (words.join(led, "line_id").groupBy(F.col("word").alias("keyword"))
            .agg(F.count("*").alias("searches"), F.count_if("viewed").alias("viewed"), F.count_if("paid").alias("paid"))
            .withColumn("view_rate", F.col("viewed") / F.col("searches")))


def sku_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Displays, detail views, carts, orders and payments per SKU and day, with
    the rate from each step to the next."""
    events = stats.product_measures(common.Layers(spark, base), DAY_MS)

    def total(kind: str, value):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0)).cast("long")
    # The measures are grouped by order already, so each group is one order.
    order = F.col("order_id").isNotNull().cast("int")
    steps = {"displays": total("display", F.col("n")), "detail_views": total("click", F.col("n")),
             "carts": total("cart", F.col("n")), "orders": total("order", order), "payments": total("payment", order)}
    rows = (events.groupBy("sku_id", day_of_millis("__w").alias("day"))
            .agg(*[value.alias(name) for name, value in steps.items()])
            .where(" + ".join(steps) + " > 0"))
    names = list(steps)
    rates = [F.try_divide(F.col(b).cast("double"), F.col(a)).alias(rate)
             for a, b, rate in zip(names, names[1:], ("view_rate", "cart_rate", "order_rate", "payment_rate"))]
    return rows.select("sku_id", "day", *names, *rates)


def bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of SKUs in the same order, and how far their number exceeds
    chance (``lift``)."""
    return _together(common.Layers(spark, base, store=False).order_facts())


def _together(lines: DataFrame) -> DataFrame:
    """Pairs of SKUs in the same order, from the ``order_id, sku_id`` of order lines."""
    items = config.stored(lines.where(F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct(), "order-items")
    orders = items.agg(F.count_distinct("order_id")).first()[0]
    each = items.where("order_id is not null").groupBy("sku_id").agg(F.count("*").alias("orders"))
    pairs = (items.withColumnRenamed("sku_id", "sku_a").join(items.withColumnRenamed("sku_id", "sku_b"), "order_id")
             .where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_both")))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("sku_id").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"sku_{side}")
    lift = F.col("orders_both") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def row_history(spark: SparkSession, base: str, *names: str) -> DataFrame:
    """Every version of every row of the source tables, or of the tables
    ``names`` only, with the time it was valid."""
    config.prepare(spark)
    raw = (tables.read_table(spark, base, name) for name in (tables.DB_CHANGES, tables.CATALOG_CHANGES))
    first, second = (t.select("change_id", "topic", "value", "captured_at") for t in raw)
    changes = (normalize_changes(first.unionByName(second), common.SHOP_DATABASES, names or None, more=["captured_at"])
               .withColumn("id", dim_ops.change_key()).where(F.col("id").isNotNull()))
    order = Window.partitionBy("table_name", "id").orderBy("change_id")
    kept = F.when(F.col("type") != "delete", 1)
    return (changes.withColumn("version", F.count(kept).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("valid_to", F.lead("captured_at").over(order)).where("type <> 'delete'")
            .select("table_name", "id", "version", "change_id", F.col("captured_at").alias("valid_from"), "valid_to",
                    F.col("after").alias("row")))


def product_keyword_stats(spark: SparkSession, base: str, folder: str | None = None, batch: int = 0) -> DataFrame:
    """Per window and keyword, how often products with the keyword in their
    name were clicked, put in carts and ordered.  The rows are appended to the
    table ``keyword_stats`` below ``folder``, by day."""
    layers = common.Layers(spark, base)
    rows = config.stored(stats.product_stats_of(layers).where("sku_name is not null and click_ct + cart_ct + order_ct > 0")
                         .select("stt", "edt", "sku_name", "click_ct", "cart_ct", "order_ct"), "product-windows")
    names = config.stored(rows.select("sku_name").distinct(), "product-names")
    words = kw.keyword_counts(names, "sku_name", layers.words(), ["sku_name"])
    sources = F.explode(F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"{s}_ct").alias("ct"))
                                  for s in ("click", "cart", "order")])).alias("measure")
    found = (rows.join(words.select("sku_name", F.col("word").alias("keyword")), "sku_name")
             .select("stt", "edt", "keyword", sources).groupBy("stt", "edt", "keyword", "measure.source")
             .agg(F.sum("measure.ct").cast("long").alias("ct")).where("ct > 0")
             .select("stt", "edt", "keyword", "ct", "source", now_millis().alias("ts")))
    table = f"{folder or config.new_run_dir(spark, 'statistics')}/keyword_stats"
    write_stats(found, table, batch)
    return spark.read.schema(found.schema).parquet(f"{table}/batch_id={batch}")


def price_audit(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose price differs from the catalog price in force when
    they were ordered.  A SKU that had no price then differs from any."""
    image, money = F.col("img"), "decimal(16,2)"
    lines = common.Layers(spark, base, store=False).inserts("order_detail").select(
        F.col("change_id").alias("line"), image["id"].try_cast("bigint").alias("detail_id"), image["sku_id"].alias("sku"),
        parse_datetime(image["create_time"]).alias("create_time"), image["order_price"].try_cast(money).alias("order_price"),
        image["sku_num"].try_cast("bigint").alias("sku_num")).where("create_time IS NOT NULL AND order_price IS NOT NULL")
    prices = row_history(spark, base, "sku_info").select(
        "id", "version", "valid_from", "valid_to", F.col("row")["price"].try_cast(money).alias("price"))
    in_force = ((F.col("sku") == F.col("id")) & (F.col("valid_from") <= F.col("create_time"))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("create_time"))))
    newest = F.max_by("price", F.when(F.col("version").isNotNull(), F.col("version"))).alias("catalog_price")
    found = lines.join(prices, in_force, "left").groupBy(*lines.columns).agg(newest)
    return found.where(~F.col("order_price").eqNullSafe(F.col("catalog_price"))).select(
        "detail_id", F.col("sku").try_cast("bigint").alias("sku_id"), "create_time", "order_price", "catalog_price",
        ((F.col("order_price") - F.col("catalog_price")) * F.col("sku_num")).cast("decimal(26,2)").alias("overcharged"))


def channel_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, buyers and amount per day and channel.  An order counts for the
    channel of its buyer's last log before it, however long ago that was; orders
    without one have no channel."""
    layers = common.Layers(spark, base, store=False)
    logs = config.stored(log_ops.valid_logs(layers.parsed_logs()).where("uid IS NOT NULL")
                         .select(F.col("uid").alias("mid"), "ts", "line_id", "ch"), "user-logs")
    orders = config.stored(layers.orders().where("order_ts IS NOT NULL").select("change_id", "user_id", "total_amount", "order_ts"), "orders")
    none = F.lit(None).cast("long")
    # an order comes after all logs of the same millisecond
    places = orders.where("user_id IS NOT NULL").select(
        F.col("user_id").cast("string").alias("mid"), F.unix_millis("order_ts").alias("ts"),
        F.lit((1 << 63) - 1).alias("line_id"), F.col("change_id").alias("order"))
    steps = logs.select("mid", "ts", "line_id", none.alias("order")).unionByName(places)
    last = visits.with_last_mark(steps, F.col("order").isNull()).where("order IS NOT NULL").select("order", F.col("mark.line_id").alias("line_id"))
    channels = last.join(logs.select("line_id", "ch"), "line_id").select(F.col("order").alias("change_id"), "ch")
    return (orders.join(channels, "change_id", "left").groupBy(F.to_date("order_ts").alias("day"), "ch")
            .agg(F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(26,2)").alias("amount")))


def recommend_products(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """For every buyer the ``n`` SKUs that were most often ordered together
    with what they bought, without those that they have."""
    lines = config.stored(common.Layers(spark, base, store=False).order_facts().select("order_id", "user_id", "sku_id"), "order-lines")
    owned = config.stored(lines.where("user_id IS NOT NULL AND sku_id IS NOT NULL").select("user_id", "sku_id").distinct(), "owned")
    pairs = config.stored(_together(lines).select("sku_a", "sku_b", "orders_both"), "pairs")
    both_ways = pairs.union(pairs.select("sku_b", "sku_a", "orders_both")).toDF("owns", "sku_id", "orders_both")
    return recommendations.best_partners(owned, both_ways, n)
