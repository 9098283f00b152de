"""Round trips through the edge readers and writers."""

import os
import uuid

from pyspark.sql import functions as F

from shoplake.plans import logs
from shoplake.sources import sinks
from shoplake.streaming.sources import latest_batch, topic_stream
from tests.builders import EPOCH

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_archive_keeps_lines_byte_for_byte(spark, tmp_path):
    import datetime as dt
    lines = [(1, EPOCH, '{"a": 1}  '), (2, EPOCH + dt.timedelta(days=1), "  not json"),
             (3, EPOCH, "")]
    df = spark.createDataFrame(lines, "line_id long, received_at timestamp, line string")
    path = str(tmp_path / "archive")
    sinks.write_archive(df.where("line_id < 3"), path, 1)
    sinks.write_archive(df.where("line_id = 3"), path, 2)  # the same day again
    sinks.write_archive(df, path, 2)  # a replay adds nothing
    back = spark.read.text(path).collect()
    assert sorted((str(r.ingest_date), r.value) for r in back) == [
        ("2026-03-02", ""), ("2026-03-02", '{"a": 1}  '), ("2026-03-03", "  not json")]
    folders = sorted(p for p in os.listdir(f"{path}/batch_id=1") if p.startswith("ingest_date="))
    assert folders == ["ingest_date=2026-03-02", "ingest_date=2026-03-03"]


def test_routed_facts_and_topic_round_trip(spark, tmp_path):
    facts = spark.createDataFrame(
        [(1, "dwd_a", "insert", {"id": "1", "x": "y"}), (2, "dwd_b", "insert", {"id": "2"})],
        "change_id long, sink_table string, type string, data map<string,string>")
    path = str(tmp_path / "routed")
    sinks.write_routed(facts.where("change_id = 1"), path, 1)
    sinks.write_routed(facts.where("change_id = 2"), path, 2)
    back = spark.read.text(path).select("sink_table", F.from_json("value", "map<string,string>").alias("m"))
    assert sorted((r.sink_table, r.m) for r in back.collect()) == [
        ("dwd_a", {"id": "1", "x": "y"}), ("dwd_b", {"id": "2"})]
    topic = str(tmp_path / "topic")
    sinks.write_topic(facts.select("change_id", "type"), topic, 1)
    sinks.write_topic(facts.select("change_id", "type"), topic, 1)
    rows = spark.read.schema("change_id long, type string").json(f"{topic}/batch_id=1").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "insert"), (2, "insert")]


def test_topics_are_read_as_streams(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "n long, text string")
    topic = str(tmp_path / "topic")
    assert latest_batch(spark, topic) == -1
    sinks.write_topic(rows, topic, 0)
    now = latest_batch(spark, topic)

    def read(after, name):
        stream = topic_stream(spark, topic, "n long, text string", after)
        stream.writeStream.option("checkpointLocation", f"{tmp_path}/{name}-state").trigger(availableNow=True) \
            .start(f"{tmp_path}/{name}").awaitTermination()
        return sorted(tuple(r) for r in spark.read.schema(rows.schema).parquet(f"{tmp_path}/{name}").collect())
    assert read(-1, "all") == [(1, "a"), (2, None)] and read(now, "new") == []
    sinks.write_topic(rows.where("n = 2"), topic, 1)
    assert read(-1, "all") == [(1, "a"), (2, None), (2, None)] and read(now, "new") == [(2, None)]


def test_dimension_tables_are_created_once(spark, tmp_path):
    spark.sql(f"CREATE DATABASE made_for_test LOCATION '{tmp_path}/db'")
    schema = "dim_table string, columns array<string>, pk string, extend string"
    sinks.create_dimension_tables(spark.createDataFrame([("dim_a", ["id", "a name"], "id", "SALT = 'x'")], schema), "made_for_test")
    sinks.create_dimension_tables(spark.createDataFrame([("dim_a", ["other"], "other", "")], schema), "made_for_test")
    assert spark.table("made_for_test.dim_a").dtypes == [("id", "string"), ("a name", "string")]
    properties = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES made_for_test.dim_a").collect()}
    assert properties["key"] == "id" and properties["suffix"] == "SALT = 'x'"
    spark.sql("DROP DATABASE made_for_test CASCADE")


def test_stats_table_keeps_all_batches_of_a_day(spark, tmp_path):
    df = spark.createDataFrame([("2026-03-02 00:00:00", 1, 9), ("2026-03-03 10:00:00", 2, 9)],
                               "stt string, ct long, scratch long")
    path = str(tmp_path / "stats")
    sinks.write_stats(df, path, 1, exclude=["scratch"])
    sinks.write_stats(df.limit(1), path, 2, exclude=["scratch"])
    sinks.write_stats(df, path, 2, exclude=["scratch"])
    back = spark.read.parquet(path)
    assert back.count() == 3 and "scratch" not in back.columns
    assert sorted(r.day for r in back.select(F.col("day").cast("string")).collect()) == [
        "2026-03-02", "2026-03-02", "2026-03-03"]
