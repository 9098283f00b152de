"""Order-dependent operators that stay distributed and skew-resistant.

Spark's ``lead``/``lag`` and running aggregates need a window partition, and
a window partition is processed by one task.  A single hot key (one device
sending a third of all lines) or a global arrival order (no key at all) would
then put unbounded data into one task.  The operators here split the order
into fixed-width buckets of the ordering value, do the exact work inside each
bucket with ordinary windows, and stitch buckets together through small
per-bucket summaries.  Every task holds at most one bucket, and the summaries
hold one row per non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(value: Column, width: int) -> Column:
    """Exact floor division of a long by ``width`` (also for negatives)."""
    w = F.lit(int(width))
    return F.call_function("div", value, w) - F.when(value % w < 0, 1).otherwise(0)


def _combine(kind: str, *cols: Column) -> Column:
    if kind == "max":
        return F.greatest(*cols)
    return sum((F.coalesce(c, F.lit(0)) for c in cols), F.lit(0))


def _agg(kind: str, c: Column) -> Column:
    return F.max(c) if kind == "max" else F.sum(c)


def prior_aggregate(df: DataFrame, key: Column, tiebreak: Sequence[str], values: dict[str, Column],
                    kind: str, width: int, fanout: int = 1024, by: Sequence[str] = ()) -> DataFrame:
    """Add a column for each of ``values``: its ``kind`` ('max' or 'sum') over all
    rows strictly before each row in the order ``(key, *tiebreak)``.

    ``key`` is a long (epoch micros, a log position...).  Rows are grouped in
    fine buckets of ``width`` key units and coarse buckets of ``fanout`` fine
    buckets.  The result is exact: the row-level part comes from a window
    inside the row's fine bucket, the rest from prefix aggregates over the
    fine buckets of the same coarse bucket and over earlier coarse buckets.
    The coarse summary has one row per ``width * fanout`` key units, so its
    single ordered window stays small.  With no earlier rows, 'max' gives
    null and 'sum' gives 0.  With ``by``, whose columns must not be null, each
    group has an order of its own.
    """
    def each(source: str, target: str, over=None) -> dict[str, Column]:
        """The aggregate of every value's column ``source``, as its column ``target``."""
        found = {f"{target}{i}": _agg(kind, F.col(f"{source}{i}")) for i in range(len(values))}
        return found if over is None else {name: c.over(over) for name, c in found.items()}

    def named(columns: dict[str, Column]) -> list[Column]:
        return [c.alias(name) for name, c in columns.items()]

    # rows without a key have no place in the order: left out here for all that
    # is read below, and not by a join on one side, so that Spark sees equal
    # shuffles and runs them once
    base = (df.withColumn("__k", key.cast("long"))
              .withColumns({f"__val{i}": value for i, value in enumerate(values.values())})
              .withColumn("__b1", bucket_of(F.col("__k"), width)).withColumn("__b2", bucket_of(F.col("__b1"), fanout))
              .where(F.col("__b1").isNotNull() & F.col("__b2").isNotNull()))
    before = (Window.unboundedPreceding, -1)
    rows = base.drop("__b2").withColumns(each("__val", "__p0_", Window.partitionBy(*by, "__b1").orderBy("__k", *tiebreak).rowsBetween(*before)))

    fine = base.groupBy(*by, "__b1", "__b2").agg(*named(each("__val", "__fv")))
    fine = fine.withColumns(each("__fv", "__p1_", Window.partitionBy(*by, "__b2").orderBy("__b1").rowsBetween(*before)))
    coarse = fine.groupBy(*by, "__b2").agg(*named(each("__fv", "__cv")))
    coarse = coarse.withColumns(each("__cv", "__p2_", Window.partitionBy(*by).orderBy("__b2").rowsBetween(*before)))
    places = range(len(values))
    fine_prefix = (fine.join(coarse.select(*by, "__b2", *[f"__p2_{i}" for i in places]), [*by, "__b2"])
                   .select(*by, "__b1", *[_combine(kind, F.col(f"__p1_{i}"), F.col(f"__p2_{i}")).alias(f"__pf{i}")
                                          for i in places]))
    result = rows.join(fine_prefix, [*by, "__b1"])
    return (result.withColumns({out: _combine(kind, F.col(f"__p0_{i}"), F.col(f"__pf{i}")) for i, out in enumerate(values)})
            .drop("__k", "__b1", *[f"{name}{i}" for name in ("__val", "__p0_", "__pf") for i in places]))


def prior_max(df: DataFrame, key: Column, tiebreak: Sequence[str], value: Column, out: str,
              width: int, fanout: int = 1024, by: Sequence[str] = ()) -> DataFrame:
    """Largest ``value`` among rows strictly before each row (null if none)."""
    return prior_aggregate(df, key, tiebreak, {out: value}, "max", width, fanout, by)


def position(df: DataFrame, key: Column, tiebreak: Sequence[str], out: str,
             width: int, fanout: int = 1024) -> DataFrame:
    """1-based position of each row in the order ``(key, *tiebreak)``."""
    counted = prior_aggregate(df, key, tiebreak, {"__before": F.lit(1).cast("long")}, "sum",
                              width, fanout)
    return counted.withColumn(out, (F.col("__before") + 1).cast("long")).drop("__before")


def with_next(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
              carry: Sequence[str], bucket_ms: int, prefix: str = "next_") -> DataFrame:
    """Add, for every row, the ``ts`` and ``carry`` columns of the next row of
    the same ``keys`` in the order ``(ts, *tiebreak)`` as ``<prefix><col>``,
    plus ``<prefix>exists``.

    The order is cut into ``bucket_ms`` buckets of ``ts``: ``lead`` works
    inside a (keys, bucket) partition, and the last row of a bucket takes the
    first row of the key's next non-empty bucket from a per-bucket summary.
    Keys must not be null.
    """
    fields = [ts, *tiebreak, *carry]
    base = df.withColumn("__b", bucket_of(F.col(ts).cast("long"), bucket_ms))
    order = Window.partitionBy(*keys, "__b").orderBy(ts, *tiebreak)
    rows = base.withColumn("__nx", F.lead(F.struct(*fields)).over(order))
    firsts = rows.groupBy(*keys, "__b").agg(F.min(F.struct(*fields)).alias("__first"))
    firsts = firsts.withColumn(
        "__nb", F.lead("__first").over(Window.partitionBy(*keys).orderBy("__b")))
    joined = rows.join(firsts.select(*keys, "__b", "__nb"), [*keys, "__b"], "left")
    nxt = F.coalesce(F.col("__nx"), F.col("__nb"))
    out = joined.withColumn("__n", nxt)
    for c in [ts, *carry]:
        out = out.withColumn(prefix + c, F.col("__n").getField(c))
    out = out.withColumn(prefix + "exists", F.col("__n").isNotNull())
    return out.drop("__b", "__nx", "__nb", "__n")


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             columns: Sequence[str]) -> DataFrame:
    """The first row per ``keys`` in the order of ``order`` (ascending), with
    ``order`` and ``columns``.  A grouped ``min`` over a struct, so partial
    aggregation runs before the shuffle and a hot key costs one row per task."""
    fields = [*order, *[c for c in columns if c not in order]]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__first"))
    return agg.select(*keys, *[F.col("__first").getField(c).alias(c) for c in fields])


def prior_max_strict(df: DataFrame, key: Column, values: dict[str, Column], width: int,
                     fanout: int = 1024, by: Sequence[str] = ()) -> DataFrame:
    """Add a column for each of ``values``: the largest one among rows whose
    ``key`` is strictly smaller (rows sharing a key arrived together and do not
    see each other)."""
    keyed = df.withColumn("__sk", key.cast("long")).where(F.col("__sk").isNotNull())
    per_key = keyed.groupBy(*by, "__sk").agg(*[F.max(value).alias(out) for out, value in values.items()])
    prefix = prior_aggregate(per_key, F.col("__sk"), [], {f"__{out}": F.col(out) for out in values}, "max", width, fanout, by)
    return keyed.join(prefix.select(*by, "__sk", *[F.col(f"__{out}").alias(out) for out in values]), [*by, "__sk"]).drop("__sk")
