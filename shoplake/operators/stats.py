"""Windowed statistics over epoch-aligned tumbling windows ``[stt, edt)``.

Every source is reduced to ``(window, key, measures)`` and the sources are
combined with ``unionByName`` and one grouped sum, so the plan has a single
shuffle per statistic and partial aggregation runs before it.  Distinct
order counts are computed per source first (one distinct per aggregate), then
summed, because a given order id only appears in one source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import now_millis, window_bounds, window_start_millis
from shoplake.operators.logs import is_entry

VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def _with_window(df: DataFrame, ts: str, size_ms: int) -> DataFrame:
    return df.withColumn("__w", window_start_millis(F.col(ts), size_ms))


def _bounds(size_ms: int):
    stt, edt = window_bounds(F.col("__w"), size_ms)
    return stt.alias("stt"), edt.alias("edt")


def visitor_stats(pages: DataFrame, visits: DataFrame, bounces: DataFrame,
                  size_ms: int = 10_000) -> DataFrame:
    """Per window and (vc, ch, ar, is_new): visitors (daily visits), page
    views, visits started (entries), bounces and dwell time; ``ts`` is the
    smallest contributing event time."""
    zero = F.lit(0).cast("long")
    pv = pages.select(*VISITOR_KEYS, "ts", zero.alias("uv_ct"), F.lit(1).cast("long").alias("pv_ct"),
                      F.when(is_entry(), 1).otherwise(0).cast("long").alias("sv_ct"),
                      zero.alias("uj_ct"),
                      F.coalesce(F.col("during_time"), zero).alias("dur_sum"))
    uv = visits.select(*VISITOR_KEYS, "ts", F.lit(1).cast("long").alias("uv_ct"),
                       zero.alias("pv_ct"), zero.alias("sv_ct"), zero.alias("uj_ct"),
                       zero.alias("dur_sum"))
    uj = bounces.select(*VISITOR_KEYS, "ts", zero.alias("uv_ct"), zero.alias("pv_ct"),
                        zero.alias("sv_ct"), F.lit(1).cast("long").alias("uj_ct"),
                        zero.alias("dur_sum"))
    allm = _with_window(pv.unionByName(uv).unionByName(uj), "ts", size_ms)
    agg = allm.groupBy("__w", *VISITOR_KEYS).agg(
        *[F.sum(m).cast("long").alias(m) for m in VISITOR_MEASURES], F.min("ts").alias("ts"))
    return agg.select(*_bounds(size_ms), *VISITOR_KEYS, *VISITOR_MEASURES, "ts")


AMOUNT = "decimal(26,2)"

PRODUCT_STATS_COLUMNS = [
    "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
    "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct",
    "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct",
    "refund_amount", "refund_order_ct", "comment_ct", "good_comment_ct", "ts",
]


def product_events(*, displays=None, clicks=None, favors=None, carts=None, orders=None, payments=None,
                   refunds=None, comments=None, more: tuple[str, ...] = ()) -> DataFrame:
    """All event sources in one shape: ``sku_id, ts, kind, order_id, units,
    amount, good`` and the sources' columns ``more``.  Every source has
    ``sku_id`` and an event time ``ts`` (epoch ms); orders and payments carry
    ``order_id``, ``sku_num`` and ``order_price``, refunds ``order_id`` and
    ``refund_amount``, comments ``appraise``."""
    zero = F.lit(None).cast("long")
    money = F.lit(None).cast("decimal(16,2)")

    def rows(df, kind, units=zero, amount=money, order_id=zero, good=zero):
        if df is None:
            return None
        return df.select("sku_id", "ts", F.lit(kind).alias("kind"), order_id.alias("order_id"),
                         units.cast("long").alias("units"), amount.alias("amount"),
                         good.cast("long").alias("good"), *more)
    good = F.when(F.col("appraise") == "1201", 1).otherwise(0)
    parts = [rows(displays, "display"), rows(clicks, "click"), rows(favors, "favor"),
             rows(carts, "cart"),
             rows(orders, "order", F.col("sku_num"), F.col("order_price"), F.col("order_id")),
             rows(payments, "payment", amount=F.col("order_price"), order_id=F.col("order_id")),
             rows(refunds, "refund", amount=F.col("refund_amount"), order_id=F.col("order_id")),
             rows(comments, "comment", good=good)]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def product_measures(size_ms: int, **sources) -> DataFrame:
    """The ``product_events`` of the sources as groups ``(window, sku_id, kind,
    order_id)`` with their partial measures.

    Grouping by the order id here makes the distinct order counts of the
    next level plain counts, so the whole statistic needs two shuffles,
    both after partial aggregation."""
    return grouped_events(product_events(**sources).where(F.col("sku_id").isNotNull() & F.col("ts").isNotNull()), size_ms)


def grouped_events(events: DataFrame, size_ms: int, number: Column | None = None) -> DataFrame:
    """Events as groups with partial measures.  Groups are events too, with the
    ``number`` they stand for, so those of several batches can be grouped again."""
    return _with_window(events, "ts", size_ms).groupBy("__w", "sku_id", "kind", "order_id").agg(
        (F.count(F.lit(1)) if number is None else F.sum(number)).alias("n"), F.sum("units").alias("units"),
        F.sum("amount").cast(AMOUNT).alias("amount"), F.sum("good").alias("good"),
        F.min("ts").alias("ts"))


_COUNT_KINDS = {"display_ct": "display", "click_ct": "click", "favor_ct": "favor",
                "cart_ct": "cart", "comment_ct": "comment"}
_ORDER_KINDS = {"order_ct": "order", "paid_order_ct": "payment", "refund_order_ct": "refund"}
_AMOUNT_KINDS = {"order_amount": "order", "payment_amount": "payment", "refund_amount": "refund"}


def product_totals() -> list[Column]:
    """The measures of a window and SKU, from its groups."""
    def of(kind: str, column: Column) -> Column:
        return F.when(F.col("kind") == kind, column)

    def total(column: str, kind: str, typ: str) -> Column:
        return F.coalesce(F.sum(of(kind, F.col(column))), F.lit(0)).cast(typ)
    return [*[total("n", kind, "long").alias(name) for name, kind in _COUNT_KINDS.items()],
            *[F.count(of(kind, F.col("order_id"))).alias(name) for name, kind in _ORDER_KINDS.items()],
            total("units", "order", "long").alias("order_sku_num"),
            total("good", "comment", "long").alias("good_comment_ct"),
            *[total("amount", kind, AMOUNT).alias(name) for name, kind in _AMOUNT_KINDS.items()],
            F.min("ts").alias("ts")]


def product_stats(measures: DataFrame, size_ms: int, skus: DataFrame, spus: DataFrame,
                  brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum the measures per (window, sku_id), then add SKU, SPU, brand and
    category attributes."""
    agg = measures.groupBy("__w", "sku_id").agg(*product_totals())
    return with_product_attributes(agg, size_ms, skus, spus, brands, categories)


def with_product_attributes(agg: DataFrame, size_ms: int, skus: DataFrame, spus: DataFrame,
                            brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Look up the attributes of aggregated rows (window start ``__w``,
    ``sku_id`` and totals), which are far fewer than the events."""
    sku = skus.select(F.col("id").alias("sku_id"), "sku_name", F.col("price").alias("sku_price"),
                      "spu_id", "tm_id", "category3_id")
    df = agg.join(sku, "sku_id", "left")
    df = df.join(spus.select(F.col("id").alias("spu_id"), "spu_name"), "spu_id", "left")
    df = df.join(brands.select(F.col("id").alias("tm_id"), "tm_name"), "tm_id", "left")
    df = df.join(categories.select(F.col("id").alias("category3_id"),
                                   F.col("name").alias("category3_name")), "category3_id", "left")
    stt, edt = _bounds(size_ms)
    return df.select(stt, edt, *[c for c in PRODUCT_STATS_COLUMNS if c not in ("stt", "edt")])


PROVINCE_ATTRS = ["province_name", "province_area_code", "province_iso_code",
                  "province_3166_2_code"]


def province_stats(order_wide: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per window (by the order's creation time) and province: exact order
    amount (sum of split_total_amount, cents kept) and distinct orders."""
    d = _with_window(order_wide.where(F.col("order_ts").isNotNull())
                     .withColumn("__ms", F.unix_millis("order_ts")), "__ms", size_ms)
    agg = d.groupBy("__w", "province_id").agg(
        *[F.max(c).alias(c) for c in PROVINCE_ATTRS],
        F.sum("split_total_amount").cast(AMOUNT).alias("order_amount"),
        F.count_distinct("order_id").alias("order_count"))
    return agg.select(*_bounds(size_ms), "province_id", *PROVINCE_ATTRS, "order_amount",
                      "order_count", now_millis().alias("ts"))


def keyword_stats(words: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per window and keyword: total occurrences (``ct`` of each phrase's
    words), with source 'search'.  ``words`` has ``ts``, ``word``, ``ct``."""
    d = _with_window(words, "ts", size_ms)
    agg = d.groupBy("__w", F.col("word").alias("keyword")).agg(F.sum("ct").cast("long").alias("ct"))
    return agg.select(*_bounds(size_ms), "keyword", "ct", F.lit("search").alias("source"),
                      now_millis().alias("ts"))
