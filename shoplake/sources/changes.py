"""Change capture: raw change records to uniform change envelopes.

A raw record has a dotted topic ``server.database.table`` and a JSON value
with ``before``/``after`` row images and an operation code.  The envelope
keeps the database and table names, a lower-case operation type and both
images as string maps in which JSON nulls are omitted.  Values keep their
exact text: the JSON is decoded once with a declared schema, which keeps
strings and integers as written; the few records holding fractional numbers
(which the JVM decoder would rewrite through doubles) are decoded by an
Arrow-batched Python function instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import exact_json
from shoplake.functions.maps import drop_null_values

# Operation codes of the capture connector and the envelope type they give:
# create and snapshot read are inserts.
OPERATION_TYPES = {"c": "insert", "r": "insert", "u": "update", "d": "delete"}

ENVELOPE_COLUMNS = ["change_id", "database", "table_name", "type", "before", "after"]

# A JSON number with a fraction or an exponent, or a negative zero.  The JVM
# decoder rewrites such numbers, so records holding one take the exact path.
_FRACTIONAL_NUMBER = r"[:\[,]\s*+(?:-0|-?+[0-9]++(?:\.[0-9]|[eE]))"

_IMAGE_MAP = T.MapType(T.StringType(), T.StringType())
_IMAGES_TYPE = T.StructType([T.StructField("before", _IMAGE_MAP), T.StructField("after", _IMAGE_MAP)])


_exact_images = F.pandas_udf(exact_json.decode_images, _IMAGES_TYPE)


# Declared schema of a change record's value.  Row images are string maps;
# integers and strings keep their text exactly.
CHANGE_SCHEMA = "struct<before: map<string,string>, after: map<string,string>, op: string>"


def _image(name: str):
    empty = F.create_map().cast("map<string,string>")
    return F.coalesce(drop_null_values(F.col("__j").getField(name)), empty)


def normalize_changes(raw: DataFrame, databases: Iterable[str] | None = ("shop",),
                      tables: Iterable[str] | None = None, dedupe: bool = True,
                      more: Iterable[str] = ()) -> DataFrame:
    """Raw change records (``change_id, topic, value``) to envelopes.

    Keeps records whose topic has at least three dot-separated parts and
    whose second and third parts are among ``databases`` and ``tables`` (all
    when ``None``), and whose value is a JSON object with a known operation code.  Records redelivered
    with the same ``change_id`` become one envelope (deduplicated on the raw
    record, before decoding), unless ``dedupe`` is off because the input is
    deduplicated already.

    Columns: change_id, database, table_name, type, before, after, op, and the
    input's columns ``more``.
    """
    parts = F.split(F.col("topic"), r"\.", -1)
    df = raw.select("change_id", "topic", "value", *more)
    df = df.where(F.size(parts) >= 3)
    if databases is not None:
        df = df.where(parts.getItem(1).isin(list(databases)))
    if tables is not None:
        df = df.where(parts.getItem(2).isin(list(tables)))
    if dedupe:
        df = df.dropDuplicates(["change_id"])
    decoded = df.select(
        "change_id", *more, parts.getItem(1).alias("database"), parts.getItem(2).alias("table_name"),
        "value", F.inline(F.array(F.struct(exact_json.one_object("value", CHANGE_SCHEMA).alias("__j")))))
    type_map = F.create_map(*[F.lit(x) for kv in OPERATION_TYPES.items() for x in kv])
    known = (decoded.withColumn("op", F.col("__j.op"))
             .where(F.col("op").isin(list(OPERATION_TYPES)))
             .withColumn("type", F.try_element_at(type_map, F.col("op"))))
    cols = ["change_id", "database", "table_name", "type", "before", "after", "op", *more]
    exact = F.col("value").rlike(_FRACTIONAL_NUMBER)
    common_path = known.where(~exact).select(
        "change_id", *more, "database", "table_name", "type",
        _image("before").alias("before"), _image("after").alias("after"), "op")
    exact_path = (known.where(exact).withColumn("__img", _exact_images("value"))
                  .select("change_id", *more, "database", "table_name", "type",
                          F.col("__img.before").alias("before"),
                          F.col("__img.after").alias("after"), "op"))
    return common_path.select(*cols).unionByName(exact_path.select(*cols))


def insert_images(envelopes: DataFrame, table: str) -> DataFrame:
    """After images of one table's inserts (snapshot reads included)."""
    return (envelopes.where((F.col("table_name") == table) & (F.col("type") == "insert"))
            .select("change_id", F.col("after").alias("img")))
