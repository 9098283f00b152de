"""Serving queries over product statistics: a day's GMV and top brands,
categories and SPUs.  A day is a UTC calendar date given as yyyyMMdd."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.times import day_from_key

TOTAL = "decimal(36,2)"


def _on_day(product_stats: DataFrame, day: int) -> DataFrame:
    date_text = day_from_key(day).isoformat()
    return product_stats.where(F.substring("stt", 1, 10) == F.lit(date_text))


def daily_gmv(product_stats: DataFrame, day: int) -> DataFrame:
    """One row: the day's summed order amount, 0 for a day without rows."""
    d = _on_day(product_stats, day)
    return d.agg(F.coalesce(F.sum("order_amount"), F.lit(0)).cast(TOTAL).alias("gmv")) \
        .select(F.lit(int(day)).cast("int").alias("day"), "gmv")


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows with their rank; only they reach the window."""
    return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_brands(product_stats: DataFrame, day: int, n: int = 5) -> DataFrame:
    """The day's brands by order amount; brands sharing a name merge and
    zero-amount brands stay in."""
    agg = (_on_day(product_stats, day).groupBy("tm_name")
           .agg(F.sum("order_amount").cast(TOTAL).alias("order_amount")))
    ranked = _ranked(agg, [F.col("order_amount").desc(), F.col("tm_name").asc_nulls_last()], n)
    return ranked.select("rank", "tm_name", "order_amount")


def top_categories(product_stats: DataFrame, day: int, n: int = 5) -> DataFrame:
    agg = (_on_day(product_stats, day).groupBy("category3_id", "category3_name")
           .agg(F.sum("order_amount").cast(TOTAL).alias("order_amount"))
           .where(F.col("order_amount") > 0))
    ranked = _ranked(agg, [F.col("order_amount").desc(), F.col("category3_id").asc_nulls_last(),
                           F.col("category3_name").asc_nulls_last()], n)
    return ranked.select("rank", "category3_id", "category3_name", "order_amount")


def top_spus(product_stats: DataFrame, day: int, n: int = 5) -> DataFrame:
    agg = (_on_day(product_stats, day).groupBy("spu_id", "spu_name")
           .agg(F.sum("order_amount").cast(TOTAL).alias("order_amount"),
                F.sum("order_ct").cast("long").alias("order_ct"))
           .where(F.col("order_amount") > 0))
    ranked = _ranked(agg, [F.col("order_amount").desc(), F.col("spu_id").asc_nulls_last(),
                           F.col("spu_name").asc_nulls_last()], n)
    return ranked.select("rank", "spu_id", "spu_name", "order_amount", "order_ct")
