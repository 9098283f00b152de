"""Mix sources of documents to target weights.

Every source gets a target number of words from its weight.  Whole epochs of
a source come first: each of its documents is taken once per epoch.  The
rest of the target is filled by weighted sampling without replacement: a
document's key is an exponential draw divided by its quality weight, and the
documents with the smallest keys are taken until the budget is spent.

The prefix sums are computed in two levels.  Keys are cut into ranges that
are totalled first, so that only the one range in which a source's budget
runs out is ever sorted, however large the source is.  What remains of a
source's plan is one row, and documents are chosen by comparing their key
with that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake import config
from shoplake.llm.frames import row_hash, unit, without, word_count

MEASURES = ("_size", "_key", "_range")
OUTPUTS = ("size", "source_size", "target", "taken")


def text_weight(text: Column) -> Column:
    """Quality weight of a text from 0.1 to 1: markup and filler symbols per
    word lower it."""
    symbols = F.regexp_count(text, F.lit(r"[#$%&*|!{}<>=~^\\]"))
    share = symbols / F.greatest(F.length(text) / F.lit(6.0), F.lit(1.0))
    return F.greatest(F.lit(0.1), F.lit(1.0) - F.coalesce(share, F.lit(0.0)))


def measure(docs: DataFrame, quality: Column, seed: int = 7, ranges: int = 4096) -> DataFrame:
    """Add each document's size in words, its sampling key and the range of
    keys it falls in."""
    base = without(docs, *MEASURES)
    key = -F.log(unit(row_hash(base, seed))) / quality
    # 1 - exp(-key) maps keys to (0, 1) in order, about evenly.
    part = F.floor((F.lit(1.0) - F.exp(-F.col("_key"))) * ranges).cast("int")
    return (base.withColumn("_size", word_count(F.col("text")))
            .withColumn("_key", key).withColumn("_range", part))


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Target words per source from ``(source, source_size)`` rows.

    Sources in code point order, null last, get ``weights`` in turn and
    divide ``share`` of all words by weight.  A target stops at
    ``max_epochs`` times the source's size; what is cut off is divided again
    among the others.  That ends where every open source gets the same
    amount per unit of weight, which sorting by cap per weight finds at once.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(names) - 1) % len(weights)
    by_cap = Window.orderBy("_cap_per_weight", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    return (sizes
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_cap_per_weight", F.col("_cap") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_open", F.max(F.when(F.col("_level") < F.col("_cap_per_weight"), F.col("_level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(F.col("_cap"), F.coalesce(F.col("_open") * F.col("_weight"), F.col("_cap")))
                    .alias("target")))


def plan_mix(measured: DataFrame, weights=(5, 2, 1), share: float = 1.5,
             max_epochs: float = 2.0) -> DataFrame:
    """One row per source: its size, target, whole epochs and the largest key
    that the fractional part still takes.

    A document is taken if more than half of it fits into what the documents
    before it leave, so a source misses its target by half a document at most.
    """
    measured = measured.select("source", *MEASURES)
    totals = config.stored(measured.groupBy("source", "_range").agg(F.sum("_size").alias("_words")),
                           "mix-ranges")
    targets = source_targets(totals.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, share, max_epochs)
    targets = config.stored(
        targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0)))
        .withColumn("_budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    ahead = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    open_range = (totals.withColumn("_before", F.coalesce(F.sum("_words").over(ahead), F.lit(0)))
                  .withColumnRenamed("source", "_source")
                  .join(targets, F.col("_source").eqNullSafe(F.col("source")))
                  .where((F.col("_before") <= F.col("_budget")) & (F.col("_budget") > 0))
                  .groupBy("source").agg(F.max(F.struct("_range", "_before", "_budget")).alias("_open"))
                  .select(F.col("source").alias("_source"), "_open.*"))
    open_range = config.stored(open_range.withColumnRenamed("_range", "_open_range"), "mix-open")
    keys = (measured.join(open_range, F.col("source").eqNullSafe(F.col("_source"))
                          & (F.col("_range") == F.col("_open_range")))
            .groupBy("_source", "_key", "_before", "_budget").agg(F.sum("_size").alias("_words")))
    upto = Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("_words").over(upto), F.lit(0))
    last = (keys.withColumn("_fits", start + F.col("_words") / 2 <= F.col("_budget"))
            .groupBy("_source").agg(F.max(F.when(F.col("_fits"), F.col("_key"))).alias("_last")))
    # Without a fitting key in the open range, all ranges before it are taken.
    edge = (open_range.alias("o").join(last.alias("l"), F.col("o._source").eqNullSafe(F.col("l._source")), "left")
            .select(F.col("o._source").alias("_source"), "_open_range", "_last"))
    return config.stored(
        targets.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", "target", "epochs", "_open_range", "_last"), "mix-plan")


def take(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, the times that the mix takes a document, and the sizes
    and target of its source."""
    names = without(measured, "copies", *OUTPUTS, *MEASURES).columns
    rows = measured.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), "source", *MEASURES)
    more = ((F.col("_range") < F.col("_open_range"))
            | ((F.col("_range") == F.col("_open_range")) & (F.col("_key") <= F.col("_last"))))
    copies = (F.col("epochs") + F.coalesce(more, F.lit(False)).cast("int")).cast("int")
    return (rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies)
            .select("_row.*", "source_size", "target", "copies", F.col("_size").alias("size"),
                    (F.col("_size") * F.col("copies")).alias("taken")))


def mix(docs: DataFrame, quality: Column | None = None, weights=(5, 2, 1), share: float = 1.5,
        max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Needs the columns ``text`` and ``source``; all columns of ``docs`` are
    returned.  A null source is a source of its own, a null or empty text has
    no words, and a source without words is left out.  Rows that are equal in
    every column share a key and are taken together.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "text", "source")
    measured = measure(packed, text_weight(F.col("text")) if quality is None else quality, seed).drop("text")
    light = config.stored(measured.select("source", *MEASURES), "mix-sizes")
    return (take(measured, plan_mix(light, weights, share, max_epochs))
            .where(F.col("copies") > 0)
            .select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
            .select("_doc.*"))
