"""Nearest vectors by cosine, found along several Hilbert curves.

Vectors are projected to a few random directions, shifted by a random amount
and ordered along a Hilbert curve, on which close points tend to stay close.
Each of several curves has its own directions and shift.  A query looks at a
window of its neighbours on every curve, and the best of all windows are
compared exactly.

The windows are a fixed share of the table.  Embeddings that fill all their
dimensions have no small set of candidates that holds the neighbours, and with
a share the recall stays the same at every size.  A curve is dealt into blocks
of about equal size from a histogram of its keys.  Vectors go to one block per
curve, and only the queries, which are few, are sent to all blocks that their
windows touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake import config

AXES = 4  # projected dimensions of a curve
BITS = 6  # per axis
BLOCK_ROWS = 20_000
LEAST_BLOCKS = 64
# Scores that differ by less come from rounding; smaller ids go first among them.
TIE = 1e-12


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with coordinates below
    ``2 ** bits``, one row per point."""
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # undo the turns of each level
        low = (1 << bit) - 1
        for axis in range(len(axes)):
            turned = axes[axis] >> bit & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(turned, low, swap)
            axes[axis] ^= swap
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flips
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis >> bit & 1)
    return place


@dataclass(frozen=True)
class Curve:
    directions: np.ndarray
    shift: np.ndarray

    def places(self, unit: np.ndarray) -> np.ndarray:
        """Places of vectors of length 1.  Their projections are spread about
        like a normal distribution, which the logistic curve evens out."""
        spread = unit @ self.directions * np.sqrt(len(self.directions))
        even = 1 / (1 + np.exp(-1.7 * spread))
        return hilbert(((even + self.shift) / 2 * (1 << BITS)).astype(np.int64), BITS)


def draw_curves(count: int, size: int, seed: int) -> list[Curve]:
    rng = np.random.default_rng(seed)
    return [Curve(np.linalg.qr(rng.normal(size=(size, min(AXES, size))))[0], rng.random(min(AXES, size)))
            for _ in range(count)]


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def cosine(a: Column, b: Column) -> Column:
    """In double precision and fixed order, so equal vectors score the same."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0),
                           lambda total, part: total + part)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def best_in_blocks(keep: int):
    """Best ``keep`` vectors per query within each block of a partition that
    is sorted by block, queries first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, queries, names, ids, scores = None, [], [], None, None

        def results() -> Iterator[pa.RecordBatch]:
            if ids is not None:
                row, column = np.nonzero(np.isfinite(scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(names)[row]), pa.array(ids[row, column]), pa.array(scores[row, column])],
                    ["query", "vec_id", "near"])

        for batch in batches:
            places = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            for start, end in zip(cuts, cuts[1:]) if len(places) else []:
                part = batch.slice(start, end - start)
                if places[start] != block:
                    yield from results()
                    block, queries, names, ids, scores = places[start], [], [], None, None
                asked = part.column("asks").to_numpy(zero_copy_only=False)
                vectors, own = unit_rows(part.column("vector")), part.column("id").to_numpy()
                if asked.any():
                    queries.append(vectors[asked])
                    names.append(own[asked])
                if asked.all() or not queries:
                    continue
                if ids is None:
                    queries = [np.concatenate(queries)]
                    ids = np.full((len(queries[0]), keep), -1)
                    scores = np.full((len(queries[0]), keep), -np.inf)
                for at in range(0, len(queries[0]), 1000):  # bounds the score matrix
                    rows = slice(at, at + 1000)
                    found = np.concatenate([scores[rows], queries[0][rows] @ vectors[~asked].T], axis=1)
                    owners = np.concatenate([ids[rows], np.broadcast_to(own[~asked], (len(found), (~asked).sum()))], axis=1)
                    best = np.argpartition(-found, keep - 1, axis=1)[:, :keep]
                    least = np.take_along_axis(found, best, 1).min(axis=1, keepdims=True) - TIE
                    for tied in np.flatnonzero((found >= least).sum(axis=1) > keep):
                        close = np.round(found[tied] / TIE)
                        best[tied] = np.lexsort((owners[tied], -close))[:keep]
                    scores[rows] = np.take_along_axis(found, best, 1)
                    ids[rows] = np.take_along_axis(owners, best, 1)
        yield from results()
    return run


def nearest(vectors: DataFrame, asks: Column, count: int = 5, curves: int = 20, window: float = 0.03,
            least_window: int = 500, seed: int = 29) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest other vectors
    of every row that meets ``asks``.

    ``vectors`` has the columns ``vec_id`` and ``embedding``, with embeddings of
    one length.  Null and zero vectors and those with null or non-finite
    components take no part.  ``window`` is the share of all vectors that a
    query looks at to each side on a curve.  Equal scores go to the smaller id.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), asks.alias("asks")))
    # Of equal vectors only the smallest ids can be answers, and equal queries are asked once.
    equal = Window.partitionBy("vector").orderBy("id")
    index = config.stored(rows.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= count + 1)
                          .select("id", "vector", F.lit(False).alias("asks")), "vectors")
    questions = config.stored(rows.where("asks").groupBy("vector").agg(F.min("id").alias("id"))
                              .select("id", "vector", F.lit(True).alias("asks")), "questions")
    total, size = index.agg(F.count("*"), F.max(F.size("vector"))).first()
    lines = draw_curves(curves, size or 1, seed)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_rows(batch.column("vector"))
            for number, line in enumerate(lines):
                place, rows = np.unique(line.places(unit) >> (AXES * BITS - 12), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(place + number * 4096), pa.array(rows)], ["part", "rows"])

    ahead = np.zeros(curves * 4096 + 1, np.int64)  # vectors before each part of a curve
    for part in index.mapInArrow(histogram, "part long, rows long").groupBy("part").agg(F.sum("rows").alias("n")).collect():
        ahead[part["part"] + 1] = part["n"]
    ahead = np.cumsum(ahead)
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK_ROWS))
    reach = max(window * total, least_window) / max(total, 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, ids = unit_rows(batch.column("vector")), batch.column("id").to_numpy()
            asked = batch.column("asks").to_numpy(zero_copy_only=False)
            for number, line in enumerate(lines):
                place = line.places(unit)
                part, within = place >> (AXES * BITS - 12), (place & ((1 << (AXES * BITS - 12)) - 1)) / (1 << (AXES * BITS - 12))
                start, end = ahead[part + number * 4096], ahead[part + number * 4096 + 1]
                rank = (start + within * (end - start)) / total - number
                first = (np.where(asked, rank - reach, rank).clip(0, 1) * blocks).astype(np.int64).clip(max=blocks - 1)
                last = (np.where(asked, rank + reach, rank).clip(0, 1) * blocks).astype(np.int64).clip(max=blocks - 1)
                row = np.repeat(np.arange(len(ids)), last - first + 1)
                step = np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number * blocks + first[row] + step), *(batch.column(c).take(pa.array(row)) for c in ("id", "vector", "asks"))],
                    ["block", "id", "vector", "asks"])

    kind = index.schema["vector"].dataType.simpleString()
    dealt = index.union(questions).mapInArrow(deal, f"block long, id long, vector {kind}, asks boolean")
    keep = 2 * (count + 1)
    near = (dealt.repartition("block").sortWithinPartitions("block", F.col("asks").desc())
            .mapInArrow(best_in_blocks(keep), "query long, vec_id long, near double")
            .groupBy("query", "vec_id").agg(F.max("near").alias("near")))
    best = Window.partitionBy("query").orderBy(F.round(F.col("near") / TIE).desc(), "vec_id")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= keep).drop("n", "near")
    scored = (near.join(index.select(F.col("id").alias("vec_id"), F.col("vector").alias("found")), "vec_id")
              .join(questions.select(F.col("id").alias("query"), "vector"), "query")
              .select("vector", "vec_id", cosine(F.col("vector"), F.col("found")).alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(config.stored(scored, "scored"), "vector")
            .where("query_id <> vec_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
