"""Report queries over the warehouse layers: daily and per-entity
aggregates, data-quality shares, and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.times import day_of_millis
from shoplake.operators import logs as log_ops
from shoplake.operators import orders as order_ops
from shoplake.operators import sketches
from shoplake.operators import visits
from shoplake.plans import common
from shoplake.plans import orders as order_plans
from shoplake.plans import stats as stat_plans

AMOUNT = "decimal(26,2)"
TOTAL = "decimal(36,2)"


def comment_quality_by_spu(spark: SparkSession, base: str) -> DataFrame:
    """Reviews per SPU and the share of good ones."""
    c = order_ops.typed_image(common.Layers(spark, base, store=False).inserts("comment_info"),
                              {"spu_id": "bigint", "appraise": "string"})
    agg = c.groupBy("spu_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("appraise") == "1201", 1)).alias("good"),
        F.count(F.when(F.col("appraise") == "1203", 1)).alias("bad"))
    return agg.withColumn("good_rate", (F.col("good") / F.col("comments")).cast("double"))


def payment_type_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily payments and exact paid amount per payment type."""
    p = common.Layers(spark, base, store=False).payments().where(F.col("payment_ts").isNotNull())
    return (p.groupBy(F.to_date("payment_ts").alias("day"), "payment_type")
            .agg(F.count_distinct("id").alias("payments"),
                 F.sum("total_amount").cast(AMOUNT).alias("amount")))


def hourly_gmv(spark: SparkSession, base: str) -> DataFrame:
    """Order amount, orders and lines per calendar hour of order creation."""
    ow = common.Layers(spark, base, store=False).order_facts()
    return (ow.groupBy("create_date", "create_hour")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.sum("split_total_amount").cast(AMOUNT).alias("amount")))


def daily_device_sketches(spark: SparkSession, base: str) -> DataFrame:
    """One mergeable distinct-device sketch per UTC day of valid logs."""
    valid = log_ops.valid_logs(common.Layers(spark, base).parsed_logs())
    return (valid.groupBy(day_of_millis("ts").alias("day"))
            .agg(sketches.distinct_sketch("mid").alias("sketch")))


def approx_daily_uv(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct active devices per day, from mergeable sketches."""
    return daily_device_sketches(spark, base).select(
        "day", sketches.sketch_estimate("sketch").alias("devices"))


def approx_sku_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct buyers per SKU."""
    ow = common.Layers(spark, base, store=False).order_facts().where(F.col("user_id").isNotNull())
    return (ow.groupBy("sku_id").agg(sketches.distinct_sketch("user_id").alias("__s"))
            .select("sku_id", sketches.sketch_estimate("__s").alias("buyers")))


def payment_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-to-payment
    seconds per day of payment."""
    lat = order_plans.payment_latency_rows(common.Layers(spark, base, store={"envelopes"})).where(F.col("latency_seconds").isNotNull())
    agg = lat.groupBy(F.to_date("payment_create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        sketches.quantiles("latency_seconds", [0.5, 0.9, 0.99]).alias("__q"))
    return agg.select("day", "n", *[F.col("__q")[i].cast("long").alias(name)
                                    for i, name in enumerate(["p50", "p90", "p99"])])


def _classified_pages(spark: SparkSession, base: str, *more: str) -> DataFrame:
    steps = common.Layers(spark, base, store=False).page_steps(*more)
    return visits.classify_bounces(steps, stat_plans.BOUNCE_TIMEOUT_MS)


def bounce_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of visit-starting pages that bounced, per channel."""
    entries = _classified_pages(spark, base, "ch").where(F.col("entry"))
    agg = entries.groupBy(day_of_millis("ts").alias("day"), "ch").agg(
        F.count(F.lit(1)).alias("entries"), F.count(F.when(F.col("bounce"), 1)).alias("bounces"))
    return agg.withColumn("bounce_rate", (F.col("bounces") / F.col("entries")).cast("double"))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often visitors go from each page to each next page."""
    pages = common.Layers(spark, base, store=False).pages()
    from_page = F.when(log_ops.is_entry(), F.lit(None).cast("string")).otherwise(F.col("last_page_id"))
    return (pages.groupBy(from_page.alias("from_page"), F.col("page_id").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum(F.coalesce(F.col("during_time"), F.lit(0))).cast("long").alias("dur_sum")))


def display_click_through(spark: SparkSession, base: str) -> DataFrame:
    """Daily product detail views divided by product displays, per SKU."""
    pages = common.Layers(spark, base).pages()
    sku = log_ops.sku_item()
    displays = (log_ops.display_logs(pages).where(F.col("item_type") == "sku_id")
                .select(sku.alias("sku_id"), "ts", F.lit(1).alias("d"), F.lit(0).alias("c")))
    clicks = (pages.where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"))
              .select(sku.alias("sku_id"), "ts", F.lit(0).alias("d"), F.lit(1).alias("c")))
    both = displays.unionByName(clicks).where(F.col("sku_id").isNotNull())
    agg = both.groupBy("sku_id", day_of_millis("ts").alias("day")).agg(
        F.sum("d").cast("long").alias("displays"), F.sum("c").cast("long").alias("clicks"))
    return agg.withColumn("ctr", F.when(F.col("displays") > 0,
                                        F.col("clicks") / F.col("displays")).cast("double"))


def refund_rate_by_brand(spark: SparkSession, base: str) -> DataFrame:
    """Daily refunds against orders per brand, from product statistics."""
    ps = stat_plans.product_stats(spark, base)
    agg = ps.groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day"), "tm_id").agg(
        F.max("tm_name").alias("tm_name"),
        F.sum("order_amount").cast(TOTAL).alias("order_amount"),
        F.sum("refund_amount").cast(TOTAL).alias("refund_amount"))
    rate = F.when(F.col("order_amount") != 0,
                  F.col("refund_amount").cast("double") / F.col("order_amount").cast("double"))
    return agg.withColumn("refund_rate", rate)


def new_visitor_share(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of active devices that are new, per channel."""
    logs = common.Layers(spark, base, store=False).repaired_logs()
    per_device = logs.groupBy(day_of_millis("ts").alias("day"), "ch", "mid").agg(
        F.max(F.when(F.col("is_new") == "1", 1).otherwise(0)).alias("__new"))
    agg = per_device.groupBy("day", "ch").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("__new").cast("long").alias("new_devices"))
    return agg.withColumn("share", (F.col("new_devices") / F.col("devices")).cast("double"))


def device_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per device and day: page views, visits, bounces, dwell time, first
    and last activity."""
    pages = _classified_pages(spark, base, "during_time")
    return pages.groupBy("mid", day_of_millis("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count(F.when(F.col("entry"), 1)).alias("entries"),
        F.count(F.when(F.col("bounce"), 1)).alias("bounces"),
        F.sum(F.coalesce(F.col("during_time"), F.lit(0))).cast("long").alias("dur_sum"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def keyword_daily_top(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The day's most searched keywords, ranked."""
    words = stat_plans.keyword_occurrences(common.Layers(spark, base))
    agg = words.groupBy(day_of_millis("ts").alias("day"), F.col("word").alias("keyword")) \
        .agg(F.sum("ct").cast("long").alias("ct"))
    w = Window.partitionBy("day").orderBy(F.col("ct").desc(), F.col("keyword").asc())
    return (agg.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("day", "rank", "keyword", "ct"))


def user_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per buying user: orders, lines, amount and first order time."""
    ow = common.Layers(spark, base, store={"envelopes", "dimensions"}).order_wide()
    return ow.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("split_total_amount").cast(AMOUNT).alias("amount"),
        F.min("order_ts").alias("first_order_time"),
        F.max("user_gender").alias("user_gender"), F.max("user_age").alias("user_age"))


def sku_sales_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily units, amount and orders per SKU, with the SKU's catalog name."""
    layers = common.Layers(spark, base, store={"envelopes"})
    ow = layers.order_facts()
    agg = ow.groupBy("sku_id", "create_date").agg(
        F.sum("sku_num").cast("long").alias("units"),
        F.sum("split_total_amount").cast(AMOUNT).alias("amount"),
        F.count_distinct("order_id").alias("orders"))
    skus = layers.dimension("dim_sku_info")
    named = agg.join(skus.select(F.col("id").alias("sku_id"), "sku_name"), "sku_id", "left")
    return named.select("sku_id", "create_date", "sku_name", "units", "amount", "orders")
