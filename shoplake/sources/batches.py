"""Tables and topics written one batch at a time.

``<path>/batch_id=<n>/`` holds what batch ``n`` wrote.  A batch is written to
a folder of its own that readers don't see, and renamed when it is complete.
A batch that is there already is left as it is, so a replay adds nothing, and
no write touches what another batch wrote.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINAL_BATCH = 1 << 62


def files(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = files(spark, path)
    return system.exists(place)


def write_batch(df: DataFrame, path: str, batch_id: int, kind: str = "parquet",
                partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` as one batch; False if the batch is there already."""
    spark, target = df.sparkSession, f"{path}/batch_id={int(batch_id)}"
    if exists(spark, target):
        return False
    staging = f"{path}/_writing-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).format(kind).save(staging)
    system, source = files(spark, staging)
    if not system.rename(source, files(spark, target)[1]):
        raise OSError(f"could not move {staging} to {target}")
    return True


class BatchTable:
    """A table with a fixed schema, written one batch at a time.

    The first write, also one without rows, stores the schema beside the data,
    so the table can be read whichever batches have rows.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root}/{name}"

    def write(self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        if self.schema() is None:
            fields = [f for f in df.schema.fields if f.name not in partition_by]
            fields += [df.schema[name] for name in partition_by]
            system, place = files(self.spark, f"{self.path}/_schema")
            out = system.create(place, True)
            try:
                out.write(bytearray(json.dumps(T.StructType(fields).jsonValue()).encode()))
            finally:
                out.close()
        write_batch(df, self.path, batch_id, partition_by=partition_by)

    def schema(self) -> T.StructType | None:
        path = f"{self.path}/_schema"
        if not exists(self.spark, path):
            return None
        system, place = files(self.spark, path)
        source = system.open(place)
        try:
            text = bytes(source.readAllBytes()).decode()
        finally:
            source.close()
        return T.StructType.fromJson(json.loads(text))

    def read(self) -> DataFrame | None:
        """All batches written so far with their ``batch_id``, or None before
        the first write.  Of several endings (see ``final_batch``), only the
        last one counts."""
        schema = self.schema()
        if schema is None:
            return None
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])) \
            .parquet(self.path)
        endings = [b for b in self.batches() if b >= FINAL_BATCH]
        return rows.where((F.col("batch_id") < FINAL_BATCH) | (F.col("batch_id") == max(endings))) if endings else rows

    def batches(self) -> list[int]:
        """Ids of all complete batches."""
        system, place = files(self.spark, self.path)
        names = [status.getPath().getName() for status in system.listStatus(place)]
        return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))

    def before(self, batch_id: int) -> DataFrame | None:
        df = self.read()
        return None if df is None else df.where(F.col("batch_id") < int(batch_id))

    def last(self, batch_id: int) -> DataFrame | None:
        """The latest batch before ``batch_id``, read alone."""
        schema = self.schema()
        earlier = [b for b in self.batches() if b < batch_id] if schema else []
        return self.spark.read.schema(schema).parquet(f"{self.path}/batch_id={earlier[-1]}") if earlier else None


def final_batch(table: BatchTable) -> int:
    """Id under which the groups still open are written when input ends after
    the batches of ``table``.  More batches may follow: they get an ending of
    their own, which replaces this one."""
    done = [b for b in table.batches() if b < FINAL_BATCH] if exists(table.spark, table.path) else []
    return FINAL_BATCH + (max(done) + 1 if done else 0)


def last_value(table: BatchTable, batch_id: int, columns: list[str]) -> dict:
    """Columns of the latest single-row state written before ``batch_id``
    (empty dict when there is none)."""
    prev = table.last(batch_id)
    row = None if prev is None else prev.select(*columns).first()
    return {} if row is None else row.asDict()
