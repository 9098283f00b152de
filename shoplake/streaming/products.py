"""Product statistics as a stream of windows.

The log stream and the change stream write what happens to products as events
of seven inputs, and have left out what is late by the order in which an
input's rows arrived.  Here the events are read batch by batch.  A window
closes when no input can add to it any more, and is written once.  Of the open
windows, only partial sums are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.functions.times import millis_to_ts, window_end_millis
from shoplake.operators import stats
from shoplake.operators.dimensions import dimension_view
from shoplake.operators.orders import DIMENSIONS
from shoplake.sources.batches import BatchTable

SIZE_MS = 100_000
DELAY_MS = 2_000
EVENTS = "product_events"
EVENT_SCHEMA = "sku_id long, ts long, kind string, order_id long, units long, amount decimal(16,2), good long"
INPUTS = 7  # the log, where displays and clicks come from, and one for each other kind of event
ATTRIBUTES = ("dim_sku_info", "dim_spu_info", "dim_base_trademark", "dim_base_category3")


def events(rows: DataFrame) -> DataFrame:
    """Events as they are stored.  Those without a SKU or a time count for no
    window."""
    return (rows.where(F.col("sku_id").isNotNull() & millis_to_ts("ts").isNotNull())
            .select("sku_id", "ts", "kind", "order_id", "units", "amount", "good", "input"))


class ProductStatsJob:
    """Windows over the events that a log job and a change job write."""

    def __init__(self, spark: SparkSession, root: str, logs, changes):
        self.spark, self.root, self.changes = config.prepare(spark), root, changes
        self.folders = [job.out[EVENTS].path for job in (logs, changes)]
        self.closed = BatchTable(spark, root, "out/product_stats")
        self.open = BatchTable(spark, root, "state/open")
        self.clock = BatchTable(spark, root, "state/clock")

    def _stats(self, groups: DataFrame) -> DataFrame:
        """Totals of windows with the product attributes in force now."""
        dims = self.changes.current_dimensions()
        return stats.product_stats(groups, SIZE_MS, *[dimension_view(dims, table, DIMENSIONS[table]) for table in ATTRIBUTES])

    def _passed(self, rows: DataFrame, batch: int) -> Column:
        """Whether a window is closed after the batch: each input has gone on
        for longer than the delay since its end."""
        source = F.when(F.col("kind").isin("display", "click"), "page_log").otherwise(F.col("kind"))
        latest, before = rows.select(source.alias("input"), F.col("ts").alias("latest")), self.clock.last(batch)
        if before is not None:
            latest = latest.unionByName(before)
        self.clock.write(batch, latest.groupBy("input").agg(F.max("latest").alias("latest")))
        seen, slowest = self.clock.last(batch + 1).agg(F.count("*"), F.min("latest")).first()
        return window_end_millis("ts", SIZE_MS) <= F.lit(slowest - DELAY_MS) if seen == INPUTS else F.lit(False)

    def _close(self, rows: DataFrame, batch: int) -> None:
        """Write the windows that a batch of events closes, and keep the others."""
        passed, before = self._passed(rows, batch), self.open.last(batch)
        rows = rows.withColumn("n", F.lit(1).cast("long"))
        if before is not None:
            rows = rows.unionByName(before)

        def groups(some: Column) -> DataFrame:
            return stats.grouped_events(rows.where(some), SIZE_MS, F.col("n"))
        self.open.write(batch, groups(~passed).drop("__w"))
        self.closed.write(batch, self._stats(groups(passed)))

    def start(self, trigger: dict | None = None):
        """Start writing closed windows."""
        parts = [self.spark.readStream.schema(EVENT_SCHEMA).parquet(f"{folder}/batch_id=*/input=*") for folder in self.folders]
        return (reduce(DataFrame.unionByName, parts).writeStream.foreachBatch(self._close)
                .option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(**(trigger or {"availableNow": True})).start())

    def output(self) -> DataFrame:
        """All windows so far: the closed ones as they were written, and what
        the open ones hold by now."""
        closed = self.closed.read()
        if closed is None:  # no event has been read yet
            none = self.spark.createDataFrame([], EVENT_SCHEMA)
            return self._stats(stats.grouped_events(none, SIZE_MS))
        still_open = self.open.last(self.closed.batches()[-1] + 1)
        groups = stats.grouped_events(still_open, SIZE_MS, F.col("n"))
        return closed.drop("batch_id").unionByName(self._stats(groups))
