"""Streaming jobs run over the raw tables to the end of their input.

Each function starts the Structured Streaming form of a job on the table
(read as a stream of files, processed with an available-now trigger), lets
it consume everything, closes the groups still open, and returns the job's
output table.  The same job objects run continuously with a processing-time
trigger in production.

``folder`` keeps a job's state and outputs: called again with the same folder,
a job goes on with what has arrived since.  Without it, each call starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.operators import logs as log_ops
from shoplake.sources import tables
from shoplake.plans.common import AS_OF
from shoplake.streaming import live, products
from shoplake.streaming.changes import ChangeStreamJob
from shoplake.streaming.logs import LogStreamJob
from shoplake.streaming.sources import table_stream
from shoplake.streaming.visits import VisitsJob


def _log_job(spark: SparkSession, base: str, folder: str | None, outputs, with_words: bool = False):
    config.prepare(spark)
    words = tables.read_table(spark, base, tables.WORD_DICT) if with_words else None
    job = LogStreamJob(spark, folder or config.new_run_dir(spark, "stream"), words=words, outputs=outputs)
    job.run_to_end(table_stream(spark, base, tables.LOG_LINES))
    return job


def stream_clean_logs(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming log cleaning: page logs with the new-visitor flag repaired
    in arrival order."""
    job = _log_job(spark, base, folder, outputs=())
    return job.output("page").select(*log_ops.PAGE_COLUMNS)


def _visits(spark: SparkSession, base: str, folder: str | None, name: str) -> DataFrame:
    logs = _log_job(spark, base, folder and f"{folder}/logs", outputs=())
    job = VisitsJob(spark, f"{folder}/visits" if folder else config.new_run_dir(spark, "stream"), logs)
    job.start(name).awaitTermination()
    return job.output(name)


def stream_daily_visits(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming daily unique visitors with an 11-second event-time delay."""
    return _visits(spark, base, folder, "visits")


def stream_bounces(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming bounce detection with a 1-second delay and 10-second timeout."""
    return _visits(spark, base, folder, "bounces")


def stream_visitor_stats(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming visitor statistics over 10-second windows, 11-second delay."""
    job = _log_job(spark, base, folder, outputs=("visitor_stats",))
    return job.output("visitor_stats")


def stream_keyword_stats(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming keyword statistics over 10-second windows, 1-second delay."""
    job = _log_job(spark, base, folder, outputs=("keyword_stats",),
                   with_words=True)
    return job.output("keyword_stats")


def _change_records(spark: SparkSession, base: str) -> DataFrame:
    """Both change logs as one stream."""
    return table_stream(spark, base, tables.DB_CHANGES).unionByName(table_stream(spark, base, tables.CATALOG_CHANGES))


def _change_job(spark: SparkSession, base: str, folder: str | None, **parts: bool) -> ChangeStreamJob:
    config.prepare(spark)
    job = ChangeStreamJob(spark, folder or config.new_run_dir(spark, "stream"), base, AS_OF,
                          **parts)
    job.run_to_end(_change_records(spark, base))
    return job


def stream_route_changes(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming routing with a rule table re-read for every micro-batch."""
    job = _change_job(spark, base, folder, with_orders=False)
    return job.output("facts").select("change_id", "sink_table", "type", "data")


def stream_upsert_dimensions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming dimension maintenance: the latest complete snapshot."""
    job = _change_job(spark, base, folder, with_orders=False)
    return job.current_dimensions().select("dim_table", "id", "attrs")


STREAM_ORDER_WIDE_COLUMNS = ["detail_id", "order_id", "sku_id", "user_id", "province_id",
                             "split_total_amount", "create_time", "sku_name", "tm_name",
                             "province_name"]
STREAM_PAYMENT_WIDE_COLUMNS = ["payment_id", "detail_id", "order_id", "user_id", "total_amount",
                               "payment_create_time", "order_create_time", "order_price"]


def stream_order_wide(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming order-wide rows (the job writes every order-wide column;
    this returns the key and headline columns)."""
    job = _change_job(spark, base, folder)
    return job.output("order_wide").select(*STREAM_ORDER_WIDE_COLUMNS)


def stream_payment_wide(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming payment-wide rows (headline columns of the full rows)."""
    job = _change_job(spark, base, folder)
    return job.output("payment_wide").select(*STREAM_PAYMENT_WIDE_COLUMNS)


def stream_province_stats(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming province statistics over 10-second windows, 1-second delay."""
    job = _change_job(spark, base, folder)
    return job.output("province_stats")


def _product_jobs(spark: SparkSession, base: str, folder: str | None) -> tuple[LogStreamJob, ChangeStreamJob]:
    """The two jobs that write the events of products."""
    return (_log_job(spark, base, folder and f"{folder}/logs", outputs=(products.EVENTS,)),
            _change_job(spark, base, folder and f"{folder}/changes", with_products=True))


def stream_product_stats(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Streaming product statistics over 100-second windows, 2-second delay:
    displays and clicks from the log stream, everything else from the change
    stream."""
    logs, changes = _product_jobs(spark, base, folder)
    root = f"{folder}/products" if folder else config.new_run_dir(spark, "stream")
    job = products.ProductStatsJob(spark, root, logs, changes)
    job.start().awaitTermination()
    return job.output()


def stream_loss_report(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Rows that each streaming job has read and left out as late, per input
    and day of their event time."""
    lost = [job.output("losses") for job in _product_jobs(spark, base, folder)]
    return (lost[0].unionByName(lost[1]).groupBy("job", "input", "day")
            .agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_late").alias("rows_late")))


def live_brand_sales(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Current order lines and amount per brand and order status, kept right
    through inserts, updates and deletes."""
    job = live.BrandSalesJob(spark, folder or config.new_run_dir(spark, "stream"))
    job.start(_change_records(spark, base)).awaitTermination()
    return job.output()
