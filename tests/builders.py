"""Small raw tables written by the tests themselves; every row is made up."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
BASE_MS = int(EPOCH.timestamp() * 1000)

RULE_COLUMNS = ["rule_seq", "op", "source_table", "operate_type", "sink_type", "sink_table",
                "sink_columns", "sink_pk", "sink_extend"]


def log_line(mid, ts_ms, page_id=None, last_page_id=None, item=None, item_type=None,
             during_time=None, is_new="0", ch="web", start=None, displays=None, **common):
    obj = {"common": {"mid": mid, "vc": "v1", "ch": ch, "ar": "110000", "is_new": is_new, **common},
           "ts": ts_ms}
    if start is not None:
        obj["start"] = start
    else:
        page = {"page_id": page_id}
        if last_page_id is not None:
            page["last_page_id"] = last_page_id
        if item is not None:
            page["item"] = item
            page["item_type"] = item_type
        if during_time is not None:
            page["during_time"] = during_time
        obj["page"] = page
    if displays is not None:
        obj["displays"] = displays
    return json.dumps(obj)


def write_logs(spark, folder, lines, received_offsets_ms=None):
    """lines: list of raw text; arrival order is list order unless offsets are given."""
    rows = []
    for i, text in enumerate(lines):
        off = received_offsets_ms[i] if received_offsets_ms else i * 1000
        rows.append((i + 1, EPOCH + dt.timedelta(milliseconds=off), text))
    pdf = pd.DataFrame(rows, columns=["line_id", "received_at", "line"])
    spark.createDataFrame(pdf, "line_id long, received_at timestamp, line string") \
        .write.mode("overwrite").parquet(f"{folder}/log_lines.parquet")


def change(change_id, table, op, before=None, after=None, db="shop"):
    value = json.dumps({"before": before, "after": after, "op": op, "ts_ms": 0,
                        "source": {"db": db, "table": table}})
    return (change_id, f"srv.{db}.{table}", value, EPOCH)


def write_changes(spark, folder, changes, catalog=()):
    schema = "change_id long, topic string, value string, captured_at timestamp"
    spark.createDataFrame(list(changes), schema).write.mode("overwrite") \
        .parquet(f"{folder}/db_changes.parquet")
    spark.createDataFrame(list(catalog), schema).write.mode("overwrite") \
        .parquet(f"{folder}/catalog_changes.parquet")


def write_rules(spark, folder, rules):
    schema = ("rule_seq long, op string, source_table string, operate_type string, sink_type string, "
              "sink_table string, sink_columns string, sink_pk string, sink_extend string")
    spark.createDataFrame(list(rules), schema).write.mode("overwrite") \
        .parquet(f"{folder}/route_rules.parquet")


def write_words(spark, folder, words):
    spark.createDataFrame([(i + 1, w) for i, w in enumerate(words)], "word_id long, word string") \
        .write.mode("overwrite").parquet(f"{folder}/word_dict.parquet")


def at(seconds: float) -> int:
    """Epoch milliseconds of a time given in seconds after the test midnight."""
    return BASE_MS + int(round(seconds * 1000))


def text_time(seconds: float) -> str:
    return (EPOCH + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


# The order-side rule set used by tests: facts for orders, lines and
# payments, and dimensions for SKUs and brands.
ORDER_RULES = [
    (1, "r", "order_info", "insert", "kafka", "dwd_order_info",
     "id,user_id,province_id,order_status,total_amount,create_time", None, None),
    (2, "r", "order_detail", "insert", "kafka", "dwd_order_detail",
     "id,order_id,sku_id,sku_name,order_price,sku_num,create_time,split_total_amount", None, None),
    (3, "r", "payment_info", "insert", "kafka", "dwd_payment_info",
     "id,order_id,user_id,total_amount,create_time", None, None),
    (4, "r", "sku_info", "insert", "hbase", "dim_sku_info", "id,spu_id,price,sku_name,tm_id,category3_id",
     None, None),
    (5, "r", "base_trademark", "insert", "hbase", "dim_base_trademark", "id,tm_name", None, None),
]
