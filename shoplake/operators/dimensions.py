"""Current-value dimensions and exact mirrors of source tables.

Dimensions keep, per (table, key), every column ever seen with the value of
the latest change that carried it: last write wins per column, and neither
deletes nor nulls erase (nulls are omitted from row images).  Mirrors
(``current_rows``) apply every insert, update and delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.sequence import position


def upsert_dimensions(dim_changes: DataFrame, schemas: DataFrame,
                      current: DataFrame | None = None) -> DataFrame:
    """Fold routed dimension changes (``change_id, dim_table, type, data``)
    into rows ``dim_table, id, attrs``.

    The key is the image's value for the table's pk from ``schemas``;
    images without it are skipped.  ``current`` is an earlier snapshot in
    the same shape (its values rank below every change), which makes the
    fold incremental: applying the same changes again gives the same rows.
    """
    pks = schemas.select("dim_table", "pk")
    keyed = (dim_changes.where(F.col("type").isin("insert", "update"))
             .join(pks, "dim_table")
             .withColumn("id", F.try_element_at(F.col("data"), F.col("pk")))
             .where(F.col("id").isNotNull()))
    cells = keyed.select("dim_table", "id", "change_id",
                         F.explode("data").alias("col", "val"))
    if current is not None:
        old = current.select("dim_table", "id", F.lit(-(1 << 62)).cast("long").alias("change_id"),
                             F.explode("attrs").alias("col", "val"))
        cells = cells.unionByName(old)
    latest = (cells.groupBy("dim_table", "id", "col")
              .agg(F.max_by("val", "change_id").alias("val")))
    return (latest.groupBy("dim_table", "id")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("col", "val"))))
                 .alias("attrs")))


def change_key() -> F.Column:
    """A change's row id: after['id'], or before['id'] when after is empty."""
    return F.when(F.size("after") > 0, F.col("after").getItem("id")) \
        .otherwise(F.col("before").getItem("id"))


def current_rows(envelopes: DataFrame) -> DataFrame:
    """Exact mirror: per (table_name, id) the latest change by change_id;
    absent when that change is a delete."""
    keyed = envelopes.withColumn("id", change_key()).where(F.col("id").isNotNull())
    latest = (keyed.groupBy("table_name", "id")
              .agg(F.max_by(F.struct("type", "after", "change_id"), "change_id").alias("__c")))
    return (latest.where(F.col("__c.type") != "delete")
            .select("table_name", "id", F.col("__c.after").alias("row"),
                    F.col("__c.change_id").alias("change_id")))


def retractions(envelopes: DataFrame) -> DataFrame:
    """A change log as signed rows: insert adds its after image, delete
    retracts its before image, update retracts before (seq 1) and adds after
    (seq 2).  Empty images give no row."""
    t = F.col("type")

    def signed(seq, add, img):
        return F.struct(F.lit(seq).cast("int").alias("seq"), F.lit(add).alias("is_add"),
                        F.col(img).alias("row"))

    rows = (F.when(t == "insert", F.array(signed(1, True, "after")))
            .when(t == "update", F.array(signed(1, False, "before"), signed(2, True, "after")))
            .when(t == "delete", F.array(signed(1, False, "before"))))
    exploded = envelopes.select("change_id", F.explode(rows).alias("__r"))
    return (exploded.select("change_id", "__r.seq", "__r.is_add", "__r.row")
            .where(F.size("row") > 0))


# Change ids are log positions below 2**62; snapshot reads get the lower
# half of the key space so that they sort before every other change.
_PHASE_SHIFT = 1 << 62


def bootstrap_order(changes: DataFrame, width: int = 4096) -> DataFrame:
    """Number changes as a consumer starting from scratch sees them: all
    snapshot reads (op 'r') in change_id order, then every other change in
    change_id order.  ``pos`` counts from 1 and is computed with bucketed
    prefix counts, never in one task."""
    phase = F.when(F.col("op") == "r", F.lit(0)).otherwise(F.lit(_PHASE_SHIFT)).cast("long")
    return position(changes, phase + F.col("change_id"), [], "pos", width)


def dimension_view(dims: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """Typed view of one dimension table: ``id`` as bigint plus the listed
    attributes ``{attr: 'type'}`` cast from text (null when unparsable)."""
    rows = dims.where(F.col("dim_table") == table)
    cols = [F.col("id").try_cast("bigint").alias("id")]
    for name, typ in columns.items():
        value = F.col("attrs").getItem(name)
        cols.append((value if typ == "string" else value.try_cast(typ)).alias(name))
    return rows.select(*cols)
