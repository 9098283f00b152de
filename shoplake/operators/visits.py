"""Visits and bounces over page logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.times import day_of_millis, millis_later
from shoplake.operators.logs import is_entry
from shoplake.operators.sequence import first_by, with_next

VISIT_COLUMNS = ["mid", "visit_date", "line_id", "ts", "vc", "ch", "ar", "is_new"]

# Width of the time buckets that cut a device's page sequence for the
# next-page lookup; it bounds the rows one task holds for one device.
NEXT_PAGE_BUCKET_MS = 60 * 60 * 1000


def daily_visits(pages: DataFrame) -> DataFrame:
    """Each device's earliest entry page (by ts, then line_id) of each UTC
    calendar day.  One grouped minimum per (mid, day).  Pages without the
    repaired flag ``is_new`` give visits without it."""
    entries = pages.where(is_entry()).withColumn("visit_date", day_of_millis("ts"))
    first = first_by(entries, ["mid", "visit_date"], ["ts", "line_id"],
                     [c for c in ("vc", "ch", "ar", "is_new") if c in pages.columns])
    return first.select(*[c for c in VISIT_COLUMNS if c in first.columns])


def classify_bounces(pages: DataFrame, timeout_ms: int = 10_000,
                     bucket_ms: int = NEXT_PAGE_BUCKET_MS) -> DataFrame:
    """Every page log with ``entry``, ``bounce`` and ``reason`` columns.

    Per device, pages are ordered by ts then line_id.  An entry bounces when
    it has no next page, when the next page is an entry, or when the next
    page comes ``timeout_ms`` or more later.  ``reason`` is 'next_entry' when
    the next page is an entry less than the timeout later, else 'timeout';
    null for pages that do not bounce.
    """
    marked = pages.withColumn("entry", is_entry())
    nxt = with_next(marked, ["mid"], "ts", ["line_id"], ["entry"], bucket_ms)
    gap_ok = F.col("next_ts") < millis_later("ts", timeout_ms)
    next_entry = F.col("next_exists") & F.col("next_entry") & gap_ok
    timed_out = ~F.col("next_exists") | ~gap_ok
    bounce = F.col("entry") & (next_entry | timed_out)
    reason = (F.when(~bounce, F.lit(None).cast("string"))
              .when(next_entry, F.lit("next_entry")).otherwise(F.lit("timeout")))
    return (nxt.withColumn("bounce", bounce).withColumn("reason", reason)
            .drop("next_ts", "next_entry", "next_exists"))


def bounces(pages: DataFrame, timeout_ms: int = 10_000,
            bucket_ms: int = NEXT_PAGE_BUCKET_MS) -> DataFrame:
    """Bounced entry pages: ``line_id, mid, ts, reason`` and the page's other
    columns."""
    return classify_bounces(pages, timeout_ms, bucket_ms).where(F.col("bounce"))


def with_last_mark(pages: DataFrame, marked: F.Column, bucket_ms: int = NEXT_PAGE_BUCKET_MS) -> DataFrame:
    """Add ``mark``, the ``(ts, line_id)`` of the device's last marked page up
    to and including each page; null before the first one.

    A device's pages are cut into time buckets, so a busy device is spread over
    many tasks.  Only one row per device and bucket is looked at in order.
    """
    place = F.struct("ts", "line_id")
    rows = pages.withColumn("__bucket", F.floor(F.col("ts") / bucket_ms)).withColumn("__at", F.when(marked, place))
    inside = (Window.partitionBy("mid", "__bucket").orderBy("ts", "line_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = Window.partitionBy("mid").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("mid", "__bucket").agg(F.max("__at").alias("__last"))
               .withColumn("__carried", F.max("__last").over(ahead)).drop("__last"))
    return (rows.withColumn("__inside", F.max("__at").over(inside)).join(carried, ["mid", "__bucket"])
            .withColumn("mark", F.coalesce("__inside", "__carried"))
            .drop("__bucket", "__at", "__inside", "__carried"))


def visit_sessions(pages: DataFrame) -> DataFrame:
    """One row per visit: a device's pages from an entry page up to its next
    one.  Pages before a device's first entry form a visit of their own."""
    order = F.struct("ts", "line_id")
    steps = F.array_sort(F.collect_list(F.struct("ts", "line_id", "page_id")))
    first = F.min(F.struct("ts", "line_id", "ch"))
    return (with_last_mark(pages, is_entry()).groupBy("mid", "mark").agg(
        first.alias("first"), F.max_by("uid", F.when(F.col("uid").isNotNull(), order)).alias("uid"),
        F.max("ts").alias("end_ts"), F.count("*").alias("pages"),
        F.sum(F.coalesce("during_time", F.lit(0))).cast("long").alias("dur_sum"),
        steps.alias("steps"), F.coalesce(F.max(F.col("page_id") == "payment"), F.lit(False)).alias("paid"))
        .select(F.col("first.line_id").alias("visit_id"), "mid", "uid", F.col("first.ch").alias("ch"),
                F.col("first.ts").alias("start_ts"), "end_ts", "pages", "dur_sum",
                F.col("steps.page_id").alias("path"), "paid"))
