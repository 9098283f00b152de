"""Writers at the edges: log archive, topics as folders of JSON lines, routed
fact topics, dimension tables and statistics tables by day.

Each writer of rows writes one batch.  Batches don't touch each other, and a
batch that is written again adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.batches import write_batch


def write_archive(lines: DataFrame, path: str, batch_id: int) -> None:
    """Keep received lines unchanged as text files by their UTC arrival date
    (``ingest_date``)."""
    dated = lines.select(F.to_date("received_at").alias("ingest_date"), "line")
    write_batch(dated, path, batch_id, "text", ["ingest_date"])


def write_lines(lines: DataFrame, path: str, batch_id: int) -> None:
    """Forward received lines unchanged to one topic folder."""
    write_batch(lines.select("line"), path, batch_id, "text")


def write_topic(df: DataFrame, path: str, batch_id: int) -> None:
    """Write rows as unkeyed JSON lines to one topic folder (nulls omitted)."""
    write_batch(df.select(F.to_json(F.struct(*df.columns)).alias("value")), path, batch_id, "text")


def write_routed(facts: DataFrame, path: str, batch_id: int) -> None:
    """Write each routed fact to the folder of its ``sink_table``; the payload
    is only the kept after image."""
    payload = facts.select("sink_table", F.to_json("data").alias("value"))
    write_batch(payload, path, batch_id, "text", ["sink_table"])


def write_stats(df: DataFrame, path: str, batch_id: int, exclude: Iterable[str] = ()) -> None:
    """Append statistics rows in field order, without transient fields, by the
    day of the window start (``stt``)."""
    keep = [c for c in df.columns if c not in set(exclude)]
    write_batch(df.select(*keep).withColumn("day", F.substring("stt", 1, 10)), path, batch_id, partition_by=["day"])


def create_dimension_tables(definitions: DataFrame, database: str) -> None:
    """Create the dimension tables (``dim_table, columns, pk, extend``, one row
    for each) that ``database`` lacks.

    All columns are text.  The key column and the rules' suffix are properties
    of the table, ``key`` and ``suffix``.  A table that exists is never altered.
    """
    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def name(text: str) -> str:
        return "`" + text.replace("`", "``") + "`"
    for row in definitions.collect():
        columns = ", ".join(f"{name(column)} STRING" for column in dict.fromkeys([row["pk"], *row["columns"]]))
        definitions.sparkSession.sql(
            f"CREATE TABLE IF NOT EXISTS {name(database)}.{name(row['dim_table'])} ({columns}) USING parquet "
            f"TBLPROPERTIES ('key' = {quoted(row['pk'])}, 'suffix' = {quoted(row['extend'])})")
