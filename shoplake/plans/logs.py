"""Log-side jobs: archive, cleaning, splitting, visits, bounces, searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.functions.times import window_end_millis
from shoplake.operators import keywords as kw
from shoplake.operators import logs as log_ops
from shoplake.operators import visits
from shoplake.operators.sequence import prior_max
from shoplake.plans import common
from shoplake.sources import sinks

# Arrival order is cut into one-second buckets (in microseconds) grouped by
# the hour for the prefix maximum behind per-line watermarks.
ARRIVAL_BUCKET_US = 1_000_000
ARRIVAL_FANOUT = 3600


def archive_logs(spark: SparkSession, base: str, folder: str | None = None, batch: int = 0) -> DataFrame:
    """Collector job: keep every received line, unchanged, in text files by UTC
    arrival date (``archive`` below ``folder``), and forward it to the raw log
    topic (``ods_base_log``).  A batch that is there already adds nothing."""
    lines = common.Layers(spark, base).lines()
    folder = folder or config.new_run_dir(spark, "logs")
    sinks.write_archive(lines, f"{folder}/archive", batch)
    sinks.write_lines(lines, f"{folder}/ods_base_log", batch)
    return lines.select("line_id", F.to_date("received_at").alias("ingest_date"), "line")


def dirty_logs(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine: lines that are not usable JSON log objects."""
    return log_ops.dirty_lines(common.Layers(spark, base).parsed_logs())


def clean_logs(spark: SparkSession, base: str) -> DataFrame:
    """Log cleaning job: page logs with the repaired new-visitor flag."""
    logs = common.Layers(spark, base).parsed_logs()
    repaired = log_ops.repair_new_flag(log_ops.valid_logs(logs))
    return log_ops.page_logs(repaired).select(*log_ops.PAGE_COLUMNS)


def start_logs(spark: SparkSession, base: str) -> DataFrame:
    """App-start records with the repaired new-visitor flag."""
    logs = common.Layers(spark, base).parsed_logs()
    return log_ops.start_logs(log_ops.repair_new_flag(log_ops.valid_logs(logs)))


def display_logs(spark: SparkSession, base: str) -> DataFrame:
    """One row per display shown on a page."""
    return log_ops.display_logs(common.Layers(spark, base, store=False).pages())


def repair_new_flag(spark: SparkSession, base: str) -> DataFrame:
    """Each device is new at most once: its first flagged log keeps the flag."""
    logs = common.Layers(spark, base).parsed_logs()
    return log_ops.repair_new_flag(log_ops.valid_logs(logs)).select(
        "line_id", "mid", "ts", "is_new_raw", "is_new")


def entry_pages(spark: SparkSession, base: str) -> DataFrame:
    """Page views that start a visit."""
    return log_ops.entry_pages(common.Layers(spark, base, store=False).pages()).select("line_id", "mid", "ts", "page_id")


def search_terms(spark: SparkSession, base: str) -> DataFrame:
    """Search phrases, from pages reached from the search page."""
    return log_ops.search_terms(common.Layers(spark, base, store=False).pages())


def search_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keywords of each search phrase, with their occurrence counts."""
    layers = common.Layers(spark, base)
    return kw.keyword_counts(layers.search_terms(), "full_word", layers.words(), ["line_id"])


def daily_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each device's first visit-starting page view of each UTC day."""
    return visits.daily_visits(common.Layers(spark, base, store=False).flagged_pages())


def bounces(spark: SparkSession, base: str, timeout_ms: int = 10_000) -> DataFrame:
    """Bounced visits: entries followed by another entry or by silence."""
    steps = common.Layers(spark, base, store=False).page_steps()
    return visits.bounces(steps, timeout_ms).select("line_id", "mid", "ts", "reason")


def token_count(spark: SparkSession, base: str) -> DataFrame:
    """Count of each comma-separated token of the SKU lists of checkout
    pages over the whole input."""
    pages = common.Layers(spark, base, store=False).pages()
    lists = pages.where((F.col("item_type") == "sku_ids") & F.col("item").isNotNull())
    tokens = lists.select(F.explode(F.split("item", ",", -1)).alias("token")).where(F.col("token") != "")
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("ct"))


def with_arrival_watermark(logs: DataFrame, delay_ms: int, out: str = "watermark") -> DataFrame:
    """Per-line watermark in arrival order (received_at, then line_id): the
    largest ts of earlier arrivals minus ``delay_ms``; null for the first."""
    marked = prior_max(logs, F.unix_micros("received_at"), ["line_id"], F.col("ts"), "__prior",
                       ARRIVAL_BUCKET_US, ARRIVAL_FANOUT)
    return marked.withColumn(out, F.try_subtract(F.col("__prior"), F.lit(delay_ms))).drop("__prior")


def late_log_rows(spark: SparkSession, base: str, delay_ms: int = 11_000,
                  size_ms: int = 10_000) -> DataFrame:
    """Valid logs that an event-time window of ``size_ms`` with a bounded
    ``delay_ms`` would drop as late, given arrival order."""
    valid = config.stored(log_ops.valid_logs(common.Layers(spark, base).parsed_logs())
                          .select("line_id", "received_at", "ts"), "arrivals")
    marked = with_arrival_watermark(valid, delay_ms)
    end = window_end_millis(F.col("ts"), size_ms)
    return (marked.withColumn("window_end", end)
            .where(F.col("window_end") <= F.col("watermark"))
            .select("line_id", "ts", "watermark", "window_end"))
