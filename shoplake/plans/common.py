"""Warehouse layers shared by the jobs.

A job builds the layers it needs through one ``Layers`` object.  A layer
that the job reads more than once (change envelopes, dimension snapshots,
cleaned logs, order facts) is written once as a Parquet table in a fresh
folder under the shared work folder and read back by every consumer: the
raw inputs are decoded once per job, lineage is cut at the layer, and the
optimizer plans the consumers with the layer's real size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.functions.times import parse_datetime
from shoplake.operators import dimensions as dim_ops
from shoplake.operators import logs as log_ops
from shoplake.operators import orders as order_ops
from shoplake.operators import routing
from shoplake.sources import tables
from shoplake.sources.changes import insert_images, normalize_changes

# Defaults of the jobs' parameters.
AS_OF = _dt.date(2026, 3, 9)
SERVING_DAY = 20260305
SHOP_DATABASES = ("shop",)


def session(spark: SparkSession) -> SparkSession:
    return config.prepare(spark)


class Layers:
    """Lazily built, once-per-job layers over the raw tables in ``base``."""

    def __init__(self, spark: SparkSession, base: str, as_of=AS_OF, store=True):
        """``store`` says which layers are written once and read back: True
        for all, False for none (every layer read once), or the names of the
        layers the job reads more than once."""
        self.spark = config.prepare(spark)
        self.base = base
        self.as_of = as_of
        self.store = store
        self._done: dict[str, DataFrame] = {}

    def _stored(self, name: str) -> bool:
        return self.store if isinstance(self.store, bool) else name in self.store

    def _once(self, name: str, build, partition_by: tuple[str, ...] = ()) -> DataFrame:
        if name not in self._done:
            df = build()
            if self._stored(name):
                df = config.stored(df, name, partition_by)
            self._done[name] = df
        return self._done[name]

    # --- change side ---------------------------------------------------------

    def rule_changes(self) -> DataFrame:
        return tables.read_table(self.spark, self.base, tables.ROUTE_RULES)

    def rules(self) -> DataFrame:
        return routing.current_rules(self.rule_changes())

    def schemas(self) -> DataFrame:
        return routing.dimension_schemas(self.rule_changes())

    def raw_envelopes(self, *names: str) -> DataFrame:
        """Envelopes of both change logs, or of the tables ``names`` only,
        decoded on demand (not stored)."""
        return normalize_changes(tables.change_tables(self.spark, self.base), SHOP_DATABASES, names or None)

    def envelopes(self) -> DataFrame:
        """Envelopes of both change logs, one per change_id, stored once by
        table."""
        return self._once("envelopes", self.raw_envelopes, ("table_name",))

    def routed(self) -> DataFrame:
        return routing.attach_rules(self.envelopes(), self.rules())

    def dimensions(self) -> DataFrame:
        """Current-value dimension rows ``dim_table, id, attrs``, stored once."""
        return self._once("dimensions", lambda: dim_ops.upsert_dimensions(
            routing.dimension_changes(self.routed()), self.schemas()), ("dim_table",))

    def dimension(self, table: str) -> DataFrame:
        return dim_ops.dimension_view(self.dimensions(), table, order_ops.DIMENSIONS[table])

    def inserts(self, table: str) -> DataFrame:
        """Insert images of one table; its records are picked out before they
        are decoded, or read from its part of the stored envelopes."""
        return insert_images(self.envelopes() if self._stored("envelopes") else self.raw_envelopes(table), table)

    def orders(self) -> DataFrame:
        return order_ops.orders_from_images(self.inserts("order_info"))

    def order_lines(self) -> DataFrame:
        return order_ops.lines_from_images(self.inserts("order_detail"))

    def payments(self) -> DataFrame:
        return order_ops.payments_from_images(self.inserts("payment_info"))

    def order_pairs(self) -> DataFrame:
        return order_ops.join_order_lines(self.orders(), self.order_lines())

    def order_facts(self) -> DataFrame:
        """Order-wide rows without dimension attributes (one per matched
        line), stored once."""
        return self._once("order_facts",
                          lambda: order_ops.order_wide_base(self.order_pairs()))

    def order_wide_full(self) -> DataFrame:
        """Order-wide rows with the order's parsed time and lookup hit flags."""
        return order_ops.enrich_order_wide(self.order_facts(), self.dimensions(), self.as_of)

    def order_wide(self) -> DataFrame:
        """Order-wide rows with the order's parsed time, stored once."""
        return self._once("order_wide", lambda: self.order_wide_full().select(*order_ops.ORDER_WIDE_COLUMNS, "order_ts"))

    def payment_pairs(self, truncate_to_day: bool = False) -> DataFrame:
        """Payment-wide pairs over the order facts (no dimension attributes)."""
        return order_ops.payment_wide_pairs(self.payments(), self.order_facts(),
                                            truncate_to_day=truncate_to_day)

    def payment_wide(self, truncate_to_day: bool = False) -> DataFrame:
        return order_ops.payment_wide(self.payments(), self.order_wide(),
                                      truncate_to_day=truncate_to_day)

    def event_images(self, table: str, fields: dict[str, str]) -> DataFrame:
        """Typed insert images of a fact table, with ``ts`` (ms) from create_time."""
        typed = order_ops.typed_image(self.inserts(table), fields)
        return typed.withColumn("ts", F.unix_millis(parse_datetime("create_time")))

    # --- log side ------------------------------------------------------------

    def lines(self) -> DataFrame:
        return tables.read_table(self.spark, self.base, tables.LOG_LINES)

    def parsed_logs(self) -> DataFrame:
        """Every raw line with its decoded fields and validity (not stored)."""
        return log_ops.parse_logs(self.lines().select("line_id", "received_at", "line"))

    def repaired_logs(self) -> DataFrame:
        """Valid logs (start and page) with the repaired new-visitor flag,
        stored once."""
        return self._once("repaired_logs", lambda: log_ops.repair_new_flag(
            log_ops.valid_logs(self.parsed_logs())))

    def valid_logs(self) -> DataFrame:
        """Valid logs as they were sent, stored once."""
        if "repaired_logs" in self._done:
            return self._done["repaired_logs"]
        return self._once("valid_logs", lambda: log_ops.valid_logs(self.parsed_logs()))

    def pages(self) -> DataFrame:
        """Page logs without the repaired flag, which takes a join to make."""
        return log_ops.page_logs(self.valid_logs())

    def flagged_pages(self) -> DataFrame:
        return log_ops.page_logs(self.repaired_logs())

    def page_steps(self, *more: str) -> DataFrame:
        """The columns by which the pages of a visit are put in order, and
        ``more``.  Stored, since each page meets its device's next one."""
        return config.stored(self.pages().select("line_id", "mid", "ts", "last_page_id", *more), "page-steps")

    def search_terms(self) -> DataFrame:
        """Search phrases, stored once: few rows, which splitting reads more
        than once.  They don't need the repaired flag, but come from the logs
        that are stored already, if any, so that no line is decoded again."""
        stored = [self._done[name] for name in ("repaired_logs", "valid_logs") if name in self._done and self._stored(name)]
        return self._once("search_terms", lambda: log_ops.search_terms(log_ops.page_logs(
            stored[0] if stored else log_ops.valid_logs(self.parsed_logs()))))

    def words(self) -> DataFrame:
        return tables.read_table(self.spark, self.base, tables.WORD_DICT)
