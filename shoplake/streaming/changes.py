"""Streaming change jobs: routing with a live rule table, current-value
dimension snapshots, the order-wide and payment-wide interval joins and
province window statistics.

Arrival order is the change log position (``change_id``).  The order-line
join's watermark at a record is the smaller of the largest order time and
the largest line time among earlier records, minus 1 ms, defined once both
have appeared; a record whose own time is below it is late and never joins.
The payment join does the same over payments and order-wide rows, which
arrive at the later change of their order and line.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.functions.times import parse_datetime, window_end_millis
from shoplake.operators import dimensions as dim_ops
from shoplake.operators import orders as order_ops
from shoplake.operators import routing, stats
from shoplake.operators.sequence import prior_max_strict
from shoplake.sources import tables
from shoplake.sources.changes import insert_images, normalize_changes
from shoplake.sources.batches import FINAL_BATCH, BatchTable, final_batch, last_value
from shoplake.sources.sinks import create_dimension_tables
from shoplake.streaming import products
from shoplake.streaming.sources import losses

POSITION_BUCKET = 4096
ORDER_LINE_MS = 5_000
PAY_BEFORE_MS = 15 * 60 * 1000
PAY_AFTER_MS = 5_000
TINY_DELAY_MS = 1


def _ms(col: str) -> Column:
    return F.unix_millis(F.col(col))


DAY_MS = 86_400_000


def _day(ts_col: str) -> Column:
    return F.floor(F.unix_millis(F.col(ts_col)) / F.lit(DAY_MS)).cast("long")


def _ms_of_text(col: str) -> Column:
    return F.unix_millis(parse_datetime(col))


def _watermark(a: Column, b: Column, delay_ms: int) -> Column:
    """min(a, b) - delay, undefined (null) until both are defined."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b) - F.lit(delay_ms))


def _of_tables(env: DataFrame, *names: str) -> DataFrame:
    """Envelopes of some tables, read from their folders alone.  A table
    without a name has the folder for nulls."""
    return env.where(F.coalesce("source", F.lit("")).isin(*names))


def _inserts(env: DataFrame, table: str) -> DataFrame:
    return insert_images(_of_tables(env, table), table)


class _Version:
    def __init__(self, dim_table, bucket, version):
        self.dim_table, self.bucket, self.version = dim_table, bucket, version


def _max(*vals):
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else None


class ChangeStreamJob:
    """Routing, dimensions, order-wide, payment-wide and province statistics
    over one change stream, with all state under ``root``."""

    def __init__(self, spark: SparkSession, root: str, rules_base: str, as_of,
                 province_size_ms: int = 10_000, province_delay_ms: int = 1_000,
                 dim_buckets: int = 64, with_orders: bool = True, with_products: bool = False,
                 database: str | None = None):
        """``with_orders`` off leaves out the order and payment joins and the
        province statistics; ``with_products`` adds the events that the product
        statistics count.  In ``database``, a table is created for every
        dimension that routing needs."""
        self.spark = config.prepare(spark)
        self.root = root
        self.rules_base = rules_base
        self.as_of = as_of
        self.province_size = province_size_ms
        self.province_delay = province_delay_ms
        self.clock = BatchTable(spark, root, "state/clock")
        self.orders = BatchTable(spark, root, "state/orders")
        self.lines = BatchTable(spark, root, "state/lines")
        self.payments = BatchTable(spark, root, "state/payments")
        self.wide = BatchTable(spark, root, "state/order_wide")
        self.dims = BatchTable(spark, root, "dimensions")
        self.manifest = BatchTable(spark, root, "state/dim_manifest")
        self.dim_buckets = dim_buckets
        self.with_orders = with_orders
        self.with_products = with_products
        self.database = database
        self.product_clock = BatchTable(spark, root, "state/product_clock")
        self.records = BatchTable(spark, root, "records")
        self.envelopes = BatchTable(spark, root, "envelopes")
        self.province_rows = BatchTable(spark, root, "state/province_rows")
        self.out = {n: BatchTable(spark, root, f"out/{n}") for n in
                    ("facts", "unrouted", "order_wide", "payment_wide", "province_stats", "losses", products.EVENTS)}
        self.rules = BatchTable(spark, root, "state/rules")
        self.dimension_tables = BatchTable(spark, root, "dimension_tables")

    # --- helpers -------------------------------------------------------------

    def _rule_changes(self) -> DataFrame:
        """The rule table is re-read for every micro-batch, so rule changes
        apply without a restart."""
        return tables.read_table(self.spark, self.rules_base, tables.ROUTE_RULES)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.dim_buckets)).cast("int")

    def _dimension_rows(self, versions) -> DataFrame | None:
        """Rows of the listed (dim_table, bucket, version) files."""
        paths = [f"{self.dims.path}/batch_id={v.version}/dim_table={v.dim_table}/bucket={v.bucket}"
                 for v in versions]
        if not paths:
            return None
        rows = self.spark.read.option("basePath", self.dims.path).parquet(*paths)
        return rows.select("dim_table", "id", "attrs", "bucket")

    def _manifest_before(self, before_batch: int) -> list:
        """Bucket versions in force before a batch: one row per
        (dim_table, bucket), at most tables x buckets rows."""
        prev = self.manifest.before(before_batch)
        if prev is None:
            return []
        latest = prev.agg(F.max("batch_id")).first()[0]
        return prev.where(F.col("batch_id") == latest).select("dim_table", "bucket", "version") \
            .collect()

    def current_dimensions(self, before_batch: int = FINAL_BATCH + 1) -> DataFrame | None:
        """The complete dimension snapshot in force before ``before_batch``."""
        rows = self._dimension_rows(self._manifest_before(before_batch))
        return None if rows is None else rows.drop("bucket")

    def _upsert_dimensions(self, routed: DataFrame, schemas: DataFrame, b: int) -> None:
        """Fold this batch's dimension changes into the snapshot, rewriting
        only the (table, key bucket) files the batch touches; the manifest
        written last switches readers to the new versions at once."""
        changes = routing.dimension_changes(routed)
        pks = schemas.select("dim_table", "pk")
        touched_changes = (changes.join(pks, "dim_table")
                           .withColumn("id", F.try_element_at(F.col("data"), F.col("pk")))
                           .where(F.col("id").isNotNull())
                           .withColumn("bucket", self._bucket()))
        touched = {(r.dim_table, r.bucket) for r in
                   touched_changes.select("dim_table", "bucket").distinct().collect()}
        manifest = {(r.dim_table, r.bucket): r.version for r in self._manifest_before(b)}
        previous = self._dimension_rows(
            [_Version(t, k, v) for (t, k), v in manifest.items() if (t, k) in touched])
        if touched:
            folded = dim_ops.upsert_dimensions(changes, schemas, previous.drop("bucket")
                                               if previous is not None else None)
            # the rows of a bucket come together, so that each is one file
            folded = folded.withColumn("bucket", self._bucket()).repartition("dim_table", "bucket")
            self.dims.write(b, folded, partition_by=["dim_table", "bucket"])
        for key in touched:
            manifest[key] = b
        rows = [(t, int(k), int(v)) for (t, k), v in sorted(manifest.items())]
        self.manifest.write(b, self.spark.createDataFrame(
            rows, "dim_table string, bucket int, version long"))

    def _define_dimension_tables(self, schemas: DataFrame, b: int) -> None:
        """Keep the definition (columns, key, suffix) of each dimension table
        when it is first needed; a table that exists is never altered."""
        known = self.dimension_tables.before(b)
        if known is not None:
            schemas = schemas.join(known.select("dim_table"), "dim_table", "left_anti")
        self.dimension_tables.write(b, schemas)
        if self.database:
            create_dimension_tables(schemas, self.database)

    # --- micro-batch ---------------------------------------------------------

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cache a per-batch intermediate that later steps read several
        times; released when the batch ends."""
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(df)
        return df

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._cached = []
        try:
            # stored and read back, so that later steps never re-run the
            # streaming plan: decoding alone reads the records twice
            self.records.write(batch_id, batch.select("change_id", "topic", "value"))
            records = self.records.last(batch_id + 1)
            # a folder for each table, so that later steps read only the tables they need
            envelopes = normalize_changes(records, databases=("shop",), dedupe=False).withColumn("source", F.col("table_name"))
            self.envelopes.write(batch_id, envelopes, partition_by=["source"])
            self._process(self.envelopes.last(batch_id + 1), batch_id)
        finally:
            for df in self._cached:
                df.unpersist()

    def _process(self, env: DataFrame, b: int) -> None:
        # the rules in force now stay the batch's rules if it is replayed
        self.rules.write(b, self._rule_changes())
        rule_changes = self.rules.read().where(F.col("batch_id") == b).drop("batch_id")
        rules = routing.current_rules(rule_changes)
        routed = routing.attach_rules(env, rules)
        schemas = routing.dimension_schemas(rule_changes)
        # dimensions first: a complete new snapshot per batch
        self._define_dimension_tables(schemas, b)
        kept = [r[0] for r in rules.where(F.col("sink_type") == routing.DIMENSION_SINK).select("source_table").distinct().collect()]
        self._upsert_dimensions(routing.attach_rules(_of_tables(env, *kept), rules), schemas, b)
        dims = self.current_dimensions(b + 1)
        if dims is None:
            dims = self.spark.createDataFrame([], "dim_table string, id string, "
                                                  "attrs map<string,string>")
        # then facts and the side output
        facts = routing.fact_changes(routed).withColumn("payload", F.to_json("data"))
        self.out["facts"].write(b, facts, partition_by=["sink_table"])
        self.out["unrouted"].write(b, routing.unrouted_changes(routed))
        if self.with_orders:
            self._orders(env, dims, b)

    def _orders(self, env: DataFrame, dims: DataFrame, b: int) -> None:
        prev = last_value(self.clock, b, ["order_max", "line_max", "pay_max", "wide_max",
                                          "wide_pos"])
        orders = order_ops.orders_from_images(_inserts(env, "order_info")) \
            .withColumn("pos", F.col("change_id"))
        lines = order_ops.lines_from_images(_inserts(env, "order_detail")) \
            .withColumn("pos", F.col("change_id"))
        seq = (orders.select("pos", F.lit("o").alias("kind"), _ms("order_ts").alias("t"))
               .unionByName(lines.select("pos", F.lit("l").alias("kind"), _ms("detail_ts").alias("t"))))
        seq = prior_max_strict(seq, F.col("pos"), {"__om": F.when(F.col("kind") == "o", F.col("t")),
                                                   "__lm": F.when(F.col("kind") == "l", F.col("t"))}, POSITION_BUCKET)
        om = F.greatest(F.col("__om"), F.lit(prev.get("order_max")).cast("long"))
        lm = F.greatest(F.col("__lm"), F.lit(prev.get("line_max")).cast("long"))
        seq = self._keep(seq.withColumn("wm", _watermark(om, lm, TINY_DELAY_MS)))
        late = F.coalesce(F.col("t") < F.col("wm"), F.lit(False))
        source = F.when(F.col("kind") == "o", "order_info").otherwise("order_detail")
        self._lost = [losses(seq, source, F.col("t"), {"stream_order_wide": late})]
        late = seq.where(late).select("pos")
        new_orders = orders.join(late, "pos", "left_anti")
        new_lines = lines.join(late, "pos", "left_anti")
        self.orders.write(b, new_orders.withColumn("day", _day("order_ts")), partition_by=["day"])
        self.lines.write(b, new_lines.withColumn("day", _day("detail_ts")), partition_by=["day"])
        maxima = seq.agg(F.max(F.when(F.col("kind") == "o", F.col("t"))).alias("o"),
                         F.max(F.when(F.col("kind") == "l", F.col("t"))).alias("l")).first()
        order_max = _max(prev.get("order_max"), maxima["o"])
        line_max = _max(prev.get("line_max"), maxima["l"])
        w_prev = None if prev.get("order_max") is None or prev.get("line_max") is None else \
            min(prev["order_max"], prev["line_max"]) - TINY_DELAY_MS

        # pairs with at least one side from this batch; older rows below the
        # previous watermark minus the join range can no longer match
        all_orders, all_lines = self.orders.read(), self.lines.read()
        horizon = None if w_prev is None else w_prev - ORDER_LINE_MS

        def recent(df, ts):
            if horizon is None:
                return df
            return df.where((F.col("day") >= F.lit(horizon // DAY_MS)) & (_ms(ts) >= F.lit(horizon)))
        cur_o = all_orders.where(F.col("batch_id") == b).drop("batch_id", "day")
        old_o = recent(all_orders.where(F.col("batch_id") < b), "order_ts").drop("batch_id", "day")
        cur_l = all_lines.where(F.col("batch_id") == b).drop("batch_id", "day")
        any_l = recent(all_lines.where(F.col("batch_id") <= b), "detail_ts").drop("batch_id", "day")
        pairs = (order_ops.join_order_lines(cur_o, any_l)
                 .unionByName(order_ops.join_order_lines(old_o, cur_l)))
        pairs = pairs.withColumn("arrival", F.greatest(F.col("pos"), F.col("d_pos")))
        wide = order_ops.enrich_order_wide(order_ops.order_wide_base(pairs, "arrival"), dims, self.as_of)
        wide = wide.select(*order_ops.ORDER_WIDE_COLUMNS, "order_ts", "arrival")
        self.out["order_wide"].write(b, wide)

        self._payments(env, b, prev, order_max, line_max)
        if self.with_products:
            self._product_events(env, b)
        self.out["losses"].write(b, reduce(DataFrame.unionByName, self._lost))

    def _payments(self, env: DataFrame, b: int, prev: dict, order_max, line_max) -> None:
        pays = order_ops.payments_from_images(_inserts(env, "payment_info")) \
            .withColumn("pos", F.col("change_id"))
        # not cached: most steps need two short columns of these long rows
        wide = self.out["order_wide"].read().where(F.col("batch_id") == b).drop("batch_id")
        seq = (pays.select("pos", F.lit("p").alias("kind"), _ms("payment_ts").alias("t"))
               .unionByName(wide.select(F.col("arrival").alias("pos"), F.lit("w").alias("kind"),
                                        _ms("order_ts").alias("t"))))
        seq = prior_max_strict(seq, F.col("pos"), {"__pm": F.when(F.col("kind") == "p", F.col("t")),
                                                   "__wm": F.when(F.col("kind") == "w", F.col("t"))}, POSITION_BUCKET)
        pm = F.greatest(F.col("__pm"), F.lit(prev.get("pay_max")).cast("long"))
        wmx = F.greatest(F.col("__wm"), F.lit(prev.get("wide_max")).cast("long"))
        seq = self._keep(seq.withColumn("wm", _watermark(pm, wmx, TINY_DELAY_MS))
                         .withColumn("late", F.coalesce(F.col("t") < F.col("wm"), F.lit(False))))
        source = F.when(F.col("kind") == "p", "payment_info").otherwise("order_wide")
        self._lost.append(losses(seq, source, F.col("t"), {"stream_payment_wide": F.col("late")}))
        late_pays = seq.where((F.col("kind") == "p") & F.col("late")).select("pos")
        ok_pays = pays.join(late_pays, "pos", "left_anti")
        self.payments.write(b, ok_pays.withColumn("day", _day("payment_ts")), partition_by=["day"])
        # order-wide rows: late ones (by their arrival) never join
        wide_late = seq.where((F.col("kind") == "w") & F.col("late")).select(
            F.col("pos").alias("arrival"), F.col("t").alias("__t")).distinct()
        ok_wide = wide.join(wide_late, (wide["arrival"] == wide_late["arrival"])
                            & (_ms("order_ts") == F.col("__t")), "left_anti")
        self.wide.write(b, ok_wide.withColumn("day", _day("order_ts")), partition_by=["day"])
        maxima = seq.agg(F.max(F.when(F.col("kind") == "p", F.col("t"))).alias("p"),
                         F.max(F.when(F.col("kind") == "w", F.col("t"))).alias("w"),
                         F.max(F.when(F.col("kind") == "w", F.col("pos"))).alias("wp")).first()
        pay_max = _max(prev.get("pay_max"), maxima["p"])
        wide_max = _max(prev.get("wide_max"), maxima["w"])
        w_prev = None if prev.get("pay_max") is None or prev.get("wide_max") is None else \
            min(prev["pay_max"], prev["wide_max"]) - TINY_DELAY_MS
        horizon = None if w_prev is None else w_prev - PAY_BEFORE_MS

        def recent(df, ts):
            if horizon is None:
                return df
            return df.where((F.col("day") >= F.lit(horizon // DAY_MS)) & (_ms(ts) >= F.lit(horizon)))
        all_p, all_w = self.payments.read(), self.wide.read()
        cur_p = all_p.where(F.col("batch_id") == b).drop("batch_id", "day")
        old_p = recent(all_p.where(F.col("batch_id") < b), "payment_ts").drop("batch_id", "day")
        cur_w = all_w.where(F.col("batch_id") == b).drop("batch_id", "day")
        any_w = recent(all_w.where(F.col("batch_id") <= b), "order_ts").drop("batch_id", "day")
        both = {"more": ("pos",), "more_of_order": ("arrival",)}
        joined = order_ops.payment_wide(cur_p, any_w, **both).unionByName(order_ops.payment_wide(old_p, cur_w, **both))
        self.out["payment_wide"].write(b, joined.select(*order_ops.PAYMENT_WIDE_COLUMNS, "payment_ts",
                                                        F.greatest("pos", "arrival").alias("arrival")))

        self.clock.write(b, self.spark.createDataFrame(
            [(order_max, line_max, pay_max, wide_max, _max(prev.get("wide_pos"), maxima["wp"]))],
            "order_max long, line_max long, pay_max long, wide_max long, wide_pos long"))
        self._province(b, prev, wide_max)

    def _province(self, b: int, prev: dict, wide_max, final: bool = False) -> None:
        """Province windows over order-wide rows in arrival order: a row is
        late when its window end is at or below the largest order time among
        rows that arrived before it minus the delay.  A batch's rows arrive
        after every earlier batch's rows, so their lateness needs only this
        batch's prefix maxima and the running maximum of earlier batches."""
        size, delay = self.province_size, self.province_delay
        if not final:
            rows = self.out["order_wide"].read().where(F.col("batch_id") == b).drop("batch_id")
            rows = rows.withColumn("__t", _ms("order_ts"))
            rows = prior_max_strict(rows, F.col("arrival"), {"__prior": F.col("__t")}, POSITION_BUCKET)
            prior = F.greatest(F.col("__prior"), F.lit(prev.get("wide_max")).cast("long"))
            end = window_end_millis(F.col("__t"), size)
            in_time = F.coalesce(end > prior - F.lit(delay), F.lit(True))
            rows = self._keep(rows.withColumn("in_time", in_time))
            self._lost.append(losses(rows, F.lit("order_wide"), F.col("__t"), {"stream_province_stats": ~F.col("in_time")}))
            self.province_rows.write(b, rows.where(F.col("__t").isNotNull() & F.col("in_time")).drop("__prior", "in_time"))
        accepted = self.province_rows.read()
        lo = None if prev.get("wide_max") is None else prev["wide_max"] - delay
        up = None if final else (None if wide_max is None else wide_max - delay)
        if accepted is None or (not final and up is None):
            return
        end = window_end_millis(F.col("__t"), size)
        closing = accepted.drop("batch_id").where(F.lit(True) if lo is None else end > F.lit(lo))
        if up is not None:
            closing = closing.where(end <= F.lit(up))
        self.out["province_stats"].write(b, stats.province_stats(closing, size))

    def _product_events(self, env: DataFrame, b: int) -> None:
        """What happened to products in this batch, less what is late: each
        input is judged by the order in which its own rows arrived."""
        def images(table: str, fields: dict[str, str]) -> DataFrame:
            typed = order_ops.typed_image(_inserts(env, table), {**fields, "create_time": "string"})
            return typed.withColumn("ts", _ms_of_text("create_time")).withColumn("pos", F.col("change_id")) \
                .withColumn("input", F.lit(table))

        def joined(name: str, ts: str) -> DataFrame:
            rows = self.out[name].read().where(F.col("batch_id") == b)
            return rows.withColumn("ts", _ms(ts)).withColumn("pos", F.col("arrival")).withColumn("input", F.lit(name))
        events = stats.product_events(
            favors=images("favor_info", {"sku_id": "bigint"}), carts=images("cart_info", {"sku_id": "bigint"}),
            comments=images("comment_info", {"sku_id": "bigint", "appraise": "string"}),
            refunds=images("order_refund_info", {"sku_id": "bigint", "order_id": "bigint", "refund_amount": "decimal(16,2)"}),
            orders=joined("order_wide", "order_ts"), payments=joined("payment_wide", "payment_ts"), more=("pos", "input"))
        before = self.product_clock.last(b)
        latest = {r["input"]: r["latest"] for r in before.collect()} if before is not None else {}  # a row for each input
        marked = prior_max_strict(self._keep(events), F.col("pos"), {"__prior": F.col("ts")}, POSITION_BUCKET, by=["input"])
        earlier = reduce(lambda rest, one: F.when(F.col("input") == one[0], F.lit(one[1])).otherwise(rest), latest.items(),
                         F.lit(None).cast("long"))
        horizon = F.greatest(F.col("__prior"), earlier) - products.DELAY_MS
        late = F.coalesce(window_end_millis("ts", products.SIZE_MS) <= horizon, F.lit(False))
        marked = self._keep(marked.withColumn("late", late))
        self._lost.append(losses(marked, F.col("input"), F.col("ts"), {"stream_product_stats": F.col("late")}))
        self.out[products.EVENTS].write(b, products.events(marked.where(~F.col("late"))), partition_by=["input"])
        seen = marked.groupBy("input").agg(F.max("ts").alias("latest"))
        if before is not None:
            seen = seen.unionByName(before.select("input", "latest")).groupBy("input").agg(F.max("latest").alias("latest"))
        self.product_clock.write(b, seen)

    def flush(self) -> None:
        self._cached = []
        prev = last_value(self.clock, FINAL_BATCH, ["wide_max"])
        try:
            self._province(final_batch(self.clock), prev, None, final=True)
        finally:
            for df in self._cached:
                df.unpersist()

    # --- running -------------------------------------------------------------

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None,
              state_partitions: int | None = None):
        """Start the job.  Redelivered records are dropped by the checkpointed
        ``dropDuplicates`` state, whose partition count is fixed when the
        checkpoint is created: it is set here (default: the cluster's default
        parallelism) rather than inherited from the session."""
        conf = self.spark.conf
        before = conf.get("spark.sql.shuffle.partitions")
        parts = state_partitions or self.spark.sparkContext.defaultParallelism
        conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            deduped = source.dropDuplicates(["change_id"])
            return (deduped.writeStream.foreachBatch(self.process)
                    .option("checkpointLocation", checkpoint)
                    .trigger(**(trigger or {"availableNow": True})).start())
        finally:
            conf.set("spark.sql.shuffle.partitions", before)

    def run_to_end(self, source: DataFrame) -> None:
        """Process everything available, then close every open window."""
        query = self.start(source, f"{self.root}/checkpoint")
        query.awaitTermination()
        self.flush()

    def output(self, name: str) -> DataFrame:
        return self.out[name].read().drop("batch_id")
