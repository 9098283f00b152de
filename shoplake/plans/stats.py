"""Statistics jobs and the serving queries on top of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import keywords as kw
from shoplake.operators import logs as log_ops
from shoplake.operators import serving
from shoplake.operators import stats
from shoplake.operators import visits
from shoplake.functions.times import day_from_key
from shoplake.plans import common

VISITOR_WINDOW_MS = 10_000
PRODUCT_WINDOW_MS = 100_000
PROVINCE_WINDOW_MS = 10_000
KEYWORD_WINDOW_MS = 10_000
BOUNCE_TIMEOUT_MS = 10_000


def visitor_stats(spark: SparkSession, base: str, size_ms: int = VISITOR_WINDOW_MS,
                  timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Visitor statistics per tumbling window and (vc, ch, ar, is_new)."""
    pages = common.Layers(spark, base).flagged_pages()
    return stats.visitor_stats(pages, visits.daily_visits(pages),
                               visits.bounces(pages, timeout_ms), size_ms)


def day_window_range(day: int, size_ms: int) -> tuple[int, int]:
    """Event-time range ``[lo, hi)`` (epoch ms) of the windows of ``size_ms``
    that start on the UTC day ``day`` (yyyyMMdd)."""
    import datetime as _dt
    start = _dt.datetime.combine(day_from_key(day), _dt.time(), _dt.timezone.utc)
    day_start = int(start.timestamp() * 1000)
    day_end = day_start + 86_400_000
    first = -(-day_start // size_ms) * size_ms
    last = ((day_end - 1) // size_ms) * size_ms
    return first, last + size_ms


def product_measures(layers: common.Layers, size_ms: int = PRODUCT_WINDOW_MS,
                     ts_range: tuple[int, int] | None = None, orders_only: bool = False) -> DataFrame:
    """The seven event sources of product statistics, or only the orders,
    pre-aggregated per (window, sku_id).  ``ts_range`` keeps only events in
    ``[lo, hi)``; the filter is applied to every source before any shuffle."""
    def within(df):
        if ts_range is None:
            return df
        return df.where((F.col("ts") >= F.lit(ts_range[0])) & (F.col("ts") < F.lit(ts_range[1])))
    orders = layers.order_facts().select(
        "sku_id", "sku_num", "order_price", "order_id", F.unix_millis("order_ts").alias("ts"))
    if orders_only:
        return stats.product_measures(size_ms, orders=within(orders))
    pages = within(layers.pages())
    sku = log_ops.sku_item().alias("sku_id")
    displays = (log_ops.display_logs(pages).where(F.col("item_type") == "sku_id")
                .select(sku, "ts"))
    clicks = (pages.where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"))
              .select(sku, "ts"))
    favors = layers.event_images("favor_info", {"sku_id": "bigint", "create_time": "string"})
    carts = layers.event_images("cart_info", {"sku_id": "bigint", "create_time": "string"})
    comments = layers.event_images("comment_info", {"sku_id": "bigint", "appraise": "string",
                                                    "create_time": "string"})
    refunds = layers.event_images("order_refund_info",
                                  {"sku_id": "bigint", "order_id": "bigint",
                                   "refund_amount": "decimal(16,2)", "create_time": "string"})
    payments = layers.payment_pairs().select(
        "sku_id", "order_price", F.col("p_order_id").alias("order_id"),
        F.unix_millis("payment_ts").alias("ts"))
    return stats.product_measures(size_ms, displays=displays, clicks=clicks, favors=within(favors),
                                  carts=within(carts), orders=within(orders),
                                  payments=within(payments), refunds=within(refunds),
                                  comments=within(comments))


def product_stats_of(layers: common.Layers, size_ms: int = PRODUCT_WINDOW_MS,
                     ts_range: tuple[int, int] | None = None, orders_only: bool = False) -> DataFrame:
    return stats.product_stats(product_measures(layers, size_ms, ts_range, orders_only), size_ms,
                               layers.dimension("dim_sku_info"), layers.dimension("dim_spu_info"),
                               layers.dimension("dim_base_trademark"),
                               layers.dimension("dim_base_category3"))


def product_stats(spark: SparkSession, base: str, size_ms: int = PRODUCT_WINDOW_MS) -> DataFrame:
    """Product statistics per tumbling window and SKU, with attributes."""
    return product_stats_of(common.Layers(spark, base), size_ms)


def province_stats(spark: SparkSession, base: str, size_ms: int = PROVINCE_WINDOW_MS) -> DataFrame:
    """Province statistics per tumbling window of order creation time.

    Only the province lookup of the order-wide row is needed, so the other
    lookups are left out of the plan."""
    layers = common.Layers(spark, base, store={"envelopes"})
    provinces = layers.dimension("dim_base_province").select(
        F.col("id").alias("province_id"), F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"))
    rows = layers.order_facts().join(provinces, "province_id", "left")
    return stats.province_stats(rows, size_ms)


def keyword_occurrences(layers: common.Layers) -> DataFrame:
    """Search keywords per search line, with the line's ts and counts."""
    return kw.keyword_counts(layers.search_terms(), "full_word", layers.words(), ["line_id", "ts"])


def keyword_stats(spark: SparkSession, base: str, size_ms: int = KEYWORD_WINDOW_MS) -> DataFrame:
    """Keyword statistics per tumbling window."""
    return stats.keyword_stats(keyword_occurrences(common.Layers(spark, base)), size_ms)


def day_product_stats(spark: SparkSession, base: str, day: int, size_ms: int = PRODUCT_WINDOW_MS,
                      orders_only: bool = False) -> DataFrame:
    """Product statistics of the windows that start on one day only: every
    event source is cut to those windows' time range before aggregation.
    ``orders_only`` leaves out the products without orders and all measures
    but those of orders."""
    layers = common.Layers(spark, base, store={"envelopes", "dimensions"} if orders_only else True)
    return product_stats_of(layers, size_ms, day_window_range(day, size_ms), orders_only)


def daily_gmv(spark: SparkSession, base: str, day: int = common.SERVING_DAY) -> DataFrame:
    """Serving query: total order amount of one day."""
    return serving.daily_gmv(day_product_stats(spark, base, day, orders_only=True), day)


def top_brands(spark: SparkSession, base: str, day: int = common.SERVING_DAY, n: int = 5) -> DataFrame:
    """Serving query: the day's top brands by order amount, ranked."""
    return serving.top_brands(day_product_stats(spark, base, day), day, n)


def top_categories(spark: SparkSession, base: str, day: int = common.SERVING_DAY,
                   n: int = 5) -> DataFrame:
    """Serving query: the day's top leaf categories by order amount."""
    return serving.top_categories(day_product_stats(spark, base, day, orders_only=True), day, n)


def top_spus(spark: SparkSession, base: str, day: int = common.SERVING_DAY, n: int = 5) -> DataFrame:
    """Serving query: the day's top SPUs by order amount, with order counts."""
    return serving.top_spus(day_product_stats(spark, base, day, orders_only=True), day, n)
