"""Streaming sources over raw tables, and counts of what streams leave out."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.times import day_of_millis
from shoplake.sources.batches import BatchTable, exists, files


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet`` as a stream of new files.

    A folder is streamed as it grows; a single file is picked out of its
    folder by name.  Kafka topics carry the same columns and can replace
    this source without changes to the jobs.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    system, place = files(spark, path)
    if system.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def topic_stream(spark: SparkSession, path: str, schema: str, after: int = -1) -> DataFrame:
    """Read a topic folder of JSON lines as a stream of typed rows.

    ``after`` names the last batch to skip: -1 starts from the beginning, and
    ``latest_batch`` from what is written from now on.  A query that goes on
    from its checkpoint must name the same batch again.
    """
    lines = spark.readStream.schema("value string, batch_id long").text(path)
    rows = lines.where(F.col("batch_id") > after).select(F.from_json("value", f"struct<{schema}>").alias("row"))
    return rows.select("row.*")


def latest_batch(spark: SparkSession, path: str) -> int:
    """The last batch of a topic so far; -1 if there is none."""
    root, name = posixpath.split(path.rstrip("/"))
    return max(BatchTable(spark, root, name).batches(), default=-1) if exists(spark, path) else -1


def losses(rows: DataFrame, source: Column, ts: Column, late: dict[str, Column]) -> DataFrame:
    """Per job and day, how many rows of ``source`` it has read and how many of
    them came too late for it; ``late`` says for each job which ones did.  Rows
    without an event time have no day."""
    counted = rows.where(day_of_millis(ts).isNotNull()).groupBy(source.alias("input"), day_of_millis(ts).alias("day"))
    counted = counted.agg(F.count("*").alias("rows_read"), *[F.count_if(is_late).alias(job) for job, is_late in late.items()])
    return counted.unpivot(["input", "day", "rows_read"], list(late), "job", "rows_late").select(
        "job", "input", "day", "rows_read", "rows_late")
