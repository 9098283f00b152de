"""Daily visits and bounces as streams over accepted page logs.

The log stream judges which pages are late and stores the others.  The jobs
here read them batch by batch and keep only what is still undecided: the first
page of days that have not ended, and the pages whose next one may still come.
They are decided once no page that may still be accepted can change them, so
neither state nor work grows with the length of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import config
from shoplake.functions.times import millis_later, millis_to_ts, window_end_millis
from shoplake.operators import visits as visit_ops
from shoplake.operators.sequence import first_by
from shoplake.sources.batches import BatchTable

DAY_MS = 86_400_000
# The latest event time before a page, by which each output judges it.
CLOCKS = {"visits": "prior_valid", "bounces": "prior_page"}


class VisitsJob:
    """Daily visits and bounces over the pages that a log job accepts."""

    def __init__(self, spark: SparkSession, root: str, logs):
        self.spark, self.root, self.logs = config.prepare(spark), root, logs
        self.out = {name: BatchTable(spark, root, f"out/{name}") for name in ("visits", "bounces")}
        self.open = {name: BatchTable(spark, root, f"state/{name}") for name in self.out}

    def _rows(self, name: str, pages: DataFrame) -> DataFrame:
        """What one output has to remember of the pages that are in time for it."""
        if name == "visits":
            return visit_ops.daily_visits(pages.where(self.logs.visit_ok())).select(*visit_ops.VISIT_COLUMNS)
        return pages.where(self.logs.bounce_ok()).select("line_id", "mid", "ts", "last_page_id")

    def _found(self, name: str, rows: DataFrame) -> DataFrame:
        """The output's rows if nothing follows on ``rows``."""
        return rows if name == "visits" else visit_ops.bounces(rows, self.logs.timeout).select("line_id", "mid", "ts", "reason")

    def _decide(self, name: str, pages: DataFrame, batch: int) -> None:
        """Write what a batch of pages decides, and keep what is still open."""
        delay, before = self.logs.visit_delay if name == "visits" else self.logs.bounce_delay, self.open[name].last(batch)
        on_calendar = millis_to_ts("ts").isNotNull()
        # no page older than this is accepted after the batch
        latest = pages.where(on_calendar).agg(F.max(F.greatest(CLOCKS[name], "ts"))).first()[0]
        rows = self._rows(name, pages)
        if before is not None:
            rows = rows.unionByName(before)
        if name == "visits":
            end = window_end_millis("ts", DAY_MS)
            if before is not None:
                rows = first_by(rows, ["mid", "visit_date"], ["ts", "line_id"], visit_ops.VISIT_COLUMNS[4:]).select(*rows.columns)
        else:
            end = millis_later("ts", self.logs.timeout)
        passed = F.lit(False) if latest is None else on_calendar & (end <= F.lit(latest - delay))
        self.open[name].write(batch, rows.where(~passed))
        self.out[name].write(batch, self._found(name, rows).where(passed))

    def start(self, name: str, trigger: dict | None = None):
        """Start writing one output: ``visits`` or ``bounces``."""
        table = self.logs.accepted
        # a stream reads all columns of its schema, so it gets those that are needed only
        used = {"line_id", "mid", "ts", "last_page_id", CLOCKS[name], *(visit_ops.VISIT_COLUMNS if name == "visits" else ())}
        columns = T.StructType([field for field in table.schema().fields if field.name in used])
        pages = self.spark.readStream.schema(columns).parquet(f"{table.path}/batch_id=*/day=*")
        return (pages.writeStream.foreachBatch(lambda rows, batch: self._decide(name, rows, batch))
                .option("checkpointLocation", f"{self.root}/checkpoint-{name}")
                .trigger(**(trigger or {"availableNow": True})).start())

    def output(self, name: str) -> DataFrame:
        """Everything so far: what the stream has decided, and how the open days
        and pages stand if nothing more comes."""
        decided = self.out[name].read()
        if decided is None:  # no page has been read yet
            return self._found(name, self._rows(name, self.logs.accepted.read()))
        still_open = self.open[name].last(self.out[name].batches()[-1] + 1)
        return decided.drop("batch_id").unionByName(self._found(name, still_open))
