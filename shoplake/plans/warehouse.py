"""Store every warehouse layer by day, and read it back.

A run writes its rows beside those of earlier runs and then publishes a new
list of what each table's days consist of.  Readers follow the latest list, so
they see all of a run or nothing, and days that the run did not cover stay as
they were.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.functions.times import day_of_millis
from shoplake.operators import logs as log_ops
from shoplake.operators import orders as order_ops
from shoplake.operators import routing, visits
from shoplake.operators import stats as stat_ops
from shoplake.plans import common, stats
from shoplake.sources import tables
from shoplake.sources.batches import BatchTable

LISTING = "table_name string, day date, row_count long, path string"


def _layers(layers: common.Layers) -> dict[str, DataFrame]:
    """Every layer with its ``day``; dimensions first.  Routed changes and
    dimensions carry the name of their table, the others are one table each.
    Visits and bounces are tables of their own and count for the visitor
    statistics too, so they are worked out once and read back."""
    pages, wide = layers.flagged_pages(), layers.order_wide()
    daily = config.stored(visits.daily_visits(pages), "daily-visits")
    jumps = config.stored(visits.bounces(pages, stats.BOUNCE_TIMEOUT_MS)
                          .select("line_id", "mid", "ts", "reason", *stat_ops.VISITOR_KEYS), "bounces")
    captured = (tables.change_tables(layers.spark, layers.base).select("change_id", "captured_at")
                .dropDuplicates(["change_id"]))
    by_event = {
        "dwd_page_log": pages.select(*log_ops.PAGE_COLUMNS),
        "dwd_start_log": log_ops.start_logs(layers.repaired_logs()),
        "dwd_display_log": log_ops.display_logs(pages),
        "dwm_unique_visit": daily,
        "dwm_user_jump_detail": jumps.select("line_id", "mid", "ts", "reason"),
    }
    by_window = {
        "visitor_stats": stat_ops.visitor_stats(pages, daily, jumps, stats.VISITOR_WINDOW_MS),
        "product_stats": stats.product_stats_of(layers),
        "province_stats": stat_ops.province_stats(wide, stats.PROVINCE_WINDOW_MS),
        "keyword_stats": stat_ops.keyword_stats(stats.keyword_occurrences(layers), stats.KEYWORD_WINDOW_MS),
    }
    return {
        "dimensions": layers.dimensions().withColumnRenamed("dim_table", "table_name")
                            .withColumn("day", F.lit(None).cast("date")),
        "topics": routing.fact_changes(layers.routed()).withColumnRenamed("sink_table", "table_name")
                         .join(captured, "change_id").withColumn("day", F.to_date("captured_at")).drop("captured_at"),
        **{name: df.withColumn("day", day_of_millis("ts")) for name, df in by_event.items()},
        "dwm_order_wide": wide.select(*order_ops.ORDER_WIDE_COLUMNS, F.to_date("order_ts").alias("day")),
        "dwm_payment_wide": layers.payment_wide().withColumn("day", F.to_date("payment_ts"))
                                  .select(*order_ops.PAYMENT_WIDE_COLUMNS, "day"),
        **{name: df.withColumn("day", F.to_date("stt")) for name, df in by_window.items()},
    }


def _within(first_day: date | None, last_day: date | None) -> F.Column:
    inside = F.col("day").isNotNull()
    if first_day:
        inside = inside & (F.col("day") >= F.lit(first_day))
    return inside & (F.col("day") <= F.lit(last_day)) if last_day else inside


def backfill_warehouse(spark: SparkSession, base: str, first_day: date | None = None,
                       last_day: date | None = None, folder: str | None = None) -> DataFrame:
    """Rebuild all layers from the raw tables and store the days from
    ``first_day`` to ``last_day`` (by default every day) in ``folder`` (by
    default a folder of this session).

    Returns ``table_name``, ``day`` and ``row_count`` of what this run stored;
    dimension tables are stored whole, with a null day.
    """
    layers = common.Layers(spark, base)
    folder = folder or config.new_run_dir(spark, "warehouse")
    run, stored = uuid.uuid4().hex, []
    for name, rows in _layers(layers).items():
        shared = name in ("dimensions", "topics")
        rows = rows.where("table_name is not null") if shared else rows.withColumn("table_name", F.lit(name))
        if name != "dimensions":
            rows = rows.where(_within(first_day, last_day))
        path = f"{folder}/{name}/run={run}"
        rows.write.partitionBy("table_name", "day").parquet(path)
        back = spark.read.schema(rows.schema).parquet(path)
        # one row per table and day
        stored += [(r["table_name"], r["day"], r["count"], path) for r in back.groupBy("table_name", "day").count().collect()]

    listing = BatchTable(spark, folder, "listing")
    version = max(listing.batches(), default=-1) + 1 if listing.read() is not None else 0
    new = spark.createDataFrame(stored, LISTING)
    kept = _current(listing)
    if kept is not None:
        new = new.unionByName(kept.where(F.col("day").isNotNull() & ~_within(first_day, last_day)))
    listing.write(version, new.coalesce(1))
    return spark.createDataFrame([r[:3] for r in stored], "table_name string, day date, row_count long")


def _current(listing: BatchTable) -> DataFrame | None:
    """The latest list of stored days."""
    rows = listing.read()
    return None if rows is None else rows.where(F.col("batch_id") == max(listing.batches())).drop("batch_id")


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All stored days of one table of the warehouse in ``folder``."""
    parts = _current(BatchTable(spark, folder, "listing")).where(F.col("table_name") == name).collect()
    if not parts:
        raise ValueError(f"no table {name} in {folder}")
    days: dict[str, list[date | None]] = {}
    for part in parts:  # one row per day
        days.setdefault(part["path"], []).append(part["day"])
    frames = []
    for path, own in days.items():
        rows = spark.read.parquet(path).where(F.col("table_name") == name)
        frames.append(rows if own == [None] else rows.where(F.col("day").isin(own)))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.drop("table_name")
