"""Streaming jobs over several micro-batches and a replayed batch give the
final results stated by the DuckDB statements."""

import os
import time

import duckdb
import pyarrow.parquet as pq

from shoplake import config
from shoplake.streaming.changes import ChangeStreamJob
from tests.builders import (ORDER_RULES, at, change, log_line, text_time, write_changes, write_logs, write_rules,
                            )

TABLES = ["log_lines", "db_changes", "catalog_changes", "route_rules", "word_dict"]


def _split_by_arrival(src: str, dst: str, name: str, order: list[str], parts: int):
    """Write a table as ``parts`` files in arrival order, oldest file first."""
    table = pq.read_table(f"{src}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    folder = f"{dst}/{name}.parquet"
    os.makedirs(folder)
    n = table.num_rows
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))


def _copy(src: str, dst: str, name: str):
    pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.parquet")


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if not os.path.exists(path):
            continue
        pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{pattern}')")
    return con


def _pages_of(job):
    return sorted(r.line_id for r in job.output("page").select("line_id").collect())


def test_replayed_changes_keep_their_rules(spark, tmp_path):
    base = str(tmp_path)
    write_rules(spark, base, ORDER_RULES)
    brand = {"id": 7, "tm_name": "a"}
    order = {"id": 1, "user_id": 3, "province_id": 1, "order_status": "1001", "total_amount": "5.00",
             "create_time": text_time(1)}
    write_changes(spark, base, [change(1, "base_trademark", "r", after=brand), change(2, "order_info", "c", after=order)])
    rows = spark.read.parquet(f"{base}/db_changes.parquet")
    job = ChangeStreamJob(spark, f"{base}/job", base, "2026-03-09")
    job.process(rows.where("change_id = 1"), 0)  # a first batch without orders, lines or payments
    job.process(rows.where("change_id = 2"), 1)
    write_rules(spark, base, [(9, "r", "order_info", "insert", "kafka", "elsewhere", "id", None, None)])
    again = ChangeStreamJob(spark, f"{base}/job", base, "2026-03-09")
    again.process(rows.where("change_id = 2"), 1)
    again.flush()
    assert [(r.change_id, r.sink_table) for r in again.output("facts").collect()] == [(2, "dwd_order_info")]
    assert [(r.dim_table, r.attrs["tm_name"]) for r in again.current_dimensions().collect()] == [
        ("dim_base_trademark", "a")]
    assert {r.dim_table for r in again.dimension_tables.read().collect()} == {"dim_sku_info", "dim_base_trademark"}


def test_stream_called_again_goes_on_in_its_folder(spark, tmp_path):
    from pyspark.sql import functions as F

    from shoplake.plans import streams
    base, folder = str(tmp_path), str(tmp_path / "job")
    rows = spark.createDataFrame([(1, log_line("m", at(1), page_id="home")), (2, log_line("m", at(2), page_id="cart"))],
                                 "line_id long, line string").withColumn("received_at", F.timestamp_seconds("line_id"))
    rows.where("line_id = 1").write.parquet(f"{base}/log_lines.parquet")
    assert [r.line_id for r in streams.stream_clean_logs(spark, base, folder).collect()] == [1]
    rows.where("line_id = 2").write.mode("append").parquet(f"{base}/log_lines.parquet")
    assert sorted(r.line_id for r in streams.stream_clean_logs(spark, base, folder).collect()) == [1, 2]


def test_daily_visits_have_the_flag_of_the_page_output(spark, tmp_path):
    # the second page arrives last but happened first: in order of arrival the first one is new, in event order it isn't
    write_logs(spark, str(tmp_path), [log_line("m", at(86_400), page_id="home", is_new="1"),
                                      log_line("m", at(86_395), page_id="home", is_new="1")])
    from shoplake.plans import logs, streams
    flags = {r.visit_date.day: r.is_new for r in streams.stream_daily_visits(spark, str(tmp_path)).collect()}
    assert flags == {2: "0", 3: "1"}
    assert {r.visit_date.day: r.is_new for r in logs.daily_visits(spark, str(tmp_path)).collect()} == {2: "1", 3: "0"}


def _changes_of_products():
    """Orders, payments and other changes of SKU 7 in three parts, by arrival."""
    def order(i, seconds):
        return {"id": i, "user_id": 3, "province_id": 1, "order_status": "1001", "total_amount": "5.00", "create_time": text_time(seconds)}

    def line(i, seconds):
        return {"id": i * 10, "order_id": i, "sku_id": 7, "sku_num": 2, "order_price": "2.50", "split_total_amount": "5.00",
                "create_time": text_time(seconds)}

    def at_time(i, seconds, **more):
        return {"id": i, "sku_id": 7, "create_time": text_time(seconds), **more}
    part_1 = [("sku_info", {"id": 7, "sku_name": "ring", "tm_id": 1}), ("order_info", order(1, 10)), ("order_detail", line(1, 11)),
              ("favor_info", at_time(1, 20)), ("cart_info", at_time(1, 30)), ("comment_info", at_time(1, 40, appraise="1201")),
              ("order_refund_info", at_time(1, 50, order_id=1, refund_amount="1.25")),
              ("payment_info", {"id": 5, "order_id": 1, "user_id": 3, "total_amount": "5.00", "create_time": text_time(60)})]
    part_2 = [("order_info", order(2, 310)), ("order_detail", line(2, 311)), ("favor_info", at_time(2, 310)),
              ("favor_info", at_time(3, 90)),  # its window ended 210 s before the favourite that came before it: late
              ("cart_info", at_time(2, 60)),  # no cart has come since, so this one is in time
              ("cart_info", at_time(3, 310)), ("comment_info", at_time(2, 320, appraise="1203")),
              ("order_refund_info", at_time(2, 350, order_id=2, refund_amount="2.00")),
              ("payment_info", {"id": 6, "order_id": 2, "user_id": 3, "total_amount": "5.00", "create_time": text_time(320)})]
    part_3 = [("favor_info", at_time(4, 330))]
    rows, number = [], 0
    for part in (part_1, part_2, part_3):
        rows.append([change(number := number + 1, table, "c", after=image) for table, image in part])
    return rows


def test_a_bucket_of_a_dimension_is_one_file(spark, tmp_path):
    base = str(tmp_path)
    write_rules(spark, base, ORDER_RULES)
    skus = [change(i, "sku_info", "c", after={"id": i, "sku_name": "ring"}) for i in range(1, 41)]
    job = ChangeStreamJob(spark, f"{base}/job", base, "2026-03-09", dim_buckets=1, with_orders=False)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several tasks, though there are few rows
    try:
        job.process(spark.createDataFrame(skus, "change_id long, topic string, value string, captured_at timestamp"), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    written = os.listdir(f"{job.dims.path}/batch_id=0/dim_table=dim_sku_info/bucket=0")
    assert len([name for name in written if name.endswith(".parquet")]) == 1
    assert job.current_dimensions().count() == 40
