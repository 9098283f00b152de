"""Uniformly shuffle a corpus into shards of exact sizes.

Rows are dealt into cells by a hash, so a cell holds the same rows whichever
task reads them.  How many rows each cell sends to each piece of a shard is
drawn beforehand from the multivariate hypergeometric distribution: the
counts that a uniform shuffle of all rows would give, with the sizes of the
pieces fixed.  Each cell is put in random order and cut by its counts, the
rows move to their pieces, and every piece is put in random order again.
Since all sizes are known in advance, a row's slot in its shard follows from
its place in its piece, and no task ever sees a whole shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.frames import row_hash, without

# numpy draws exactly up to this total.
EXACT_TOTAL = 10**9
# Rows that a task should put in order, and the most cells and pieces there are.
# The latter bound the matrix, which passes through the driver and to every task;
# in larger tables, each cell and piece is put in order by several tasks.
TASK_ROWS = 50_000
MOST_PARTS = 2048


def piece_sizes(rows: int, shards: int, pieces: int) -> np.ndarray:
    """Sizes of all pieces: shard sizes differ by one at most, and so do the
    pieces of a shard."""
    def even(total: int, parts: int) -> list[int]:
        return [total // parts + (i < total % parts) for i in range(parts)]
    return np.array([n for size in even(rows, shards) for n in even(size, pieces)], dtype=np.int64)


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are good.

    Beyond the range of numpy's sampler, the distribution is inverted.  The
    chances follow from their ratios, starting at the likeliest number; those
    left out at both ends are too small for a double to tell from zero.
    """
    total = good + bad
    if draws == 0 or good == 0:
        return 0
    if total < EXACT_TOTAL:
        return int(rng.hypergeometric(good, bad, draws))
    likeliest = (draws + 1) * (good + 1) // (total + 2)
    reach = 40 + int(12 * math.sqrt(draws * (good / total) * (bad / total) * ((total - draws) / (total - 1))))
    low, high = max(0, draws - bad, likeliest - reach), min(good, draws, likeliest + reach)
    k = np.arange(low, high, dtype=np.float64)
    ratios = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(ratios)])
    chances = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def communication_matrix(cells: list[int], pieces: np.ndarray, seed: int) -> np.ndarray:
    """Rows that each cell sends to each piece; row sums are the cells' sizes
    and column sums the pieces' sizes."""
    rng = np.random.default_rng(seed)
    left = pieces.copy()
    matrix = np.zeros((len(cells), len(pieces)), dtype=np.int64)
    for i, draws in enumerate(cells):
        rest = int(left.sum())
        for j, good in enumerate(left.tolist()):
            rest -= good
            matrix[i, j] = got = hypergeometric(rng, good, rest, draws)
            draws -= got
        left -= matrix[i]
    return matrix


def parts_for(rows: int, least: int, most: int) -> int:
    """Number of parts of about ``TASK_ROWS`` rows, within limits."""
    return max(1, min(most, max(least, math.ceil(rows / TASK_ROWS))))


def numbered(rows: DataFrame, group: str, order: str, parts: int) -> DataFrame:
    """Add ``_place``, the place of each row in its ``group`` by the hash
    ``order``, from 1.  Each group is cut into ``parts`` ranges of the hash,
    which are numbered by a task each."""
    part = F.floor((F.shiftright(order, 11) + (1 << 52)) / float(1 << 53) * parts).cast("int")
    rows = rows.withColumn("_part", part if parts > 1 else F.lit(0))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order))
    if parts == 1:
        return rows.withColumn("_place", place).drop("_part")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (rows.groupBy(group, "_part").count()
             .select(group, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_ahead")))
    return (rows.withColumn("_place", place).join(ahead, [group, "_part"])
            .withColumn("_place", F.col("_place") + F.col("_ahead")).drop("_part", "_ahead"))


def shard(docs: DataFrame, shards: int = 40, seed: int = 11, cells: int | None = None,
          pieces: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shard sizes differ by one row at most.  Any row counts, also one with
    nulls or an exact repetition; repetitions get slots of their own.  An
    empty table gives an empty result.  Columns of ``docs`` named ``shard`` or
    ``slot`` are replaced.  By default the numbers of cells, and of pieces per
    shard, follow from the number of rows.
    """
    spark, plain = docs.sparkSession, without(docs, "shard", "slot")
    rows = plain.select(F.struct(*[F.col(f"`{c}`") for c in plain.columns]).alias("row"),
                        *[row_hash(plain, seed + i).alias(name) for i, name in enumerate(("_cell", "_order", "_again"))])
    total = plain.count() if cells is None or pieces is None else None
    cells = cells or parts_for(total, 256, MOST_PARTS)
    pieces = pieces or parts_for(math.ceil(total / shards), 16, MOST_PARTS // shards)
    dealt = rows.withColumn("_cell", F.pmod("_cell", F.lit(cells)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in dealt.groupBy("_cell").count().collect()}
    sizes = piece_sizes(sum(counts.values()), shards, pieces)
    matrix = communication_matrix([counts.get(i, 0) for i in range(cells)], sizes, seed)
    cuts = spark.createDataFrame([(i, row) for i, row in enumerate(np.cumsum(matrix, axis=1).tolist())],
                                 "_cell int, _cuts array<long>")
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).reshape(shards, pieces)
    starts = F.array(*[F.lit(int(n)) for n in (starts - starts[:, :1]).ravel()])

    sent = (numbered(dealt, "_cell", "_order", math.ceil(max(counts.values(), default=1) / (4 * task_rows)))
            .join(F.broadcast(cuts), "_cell")
            .select("row", "_again", F.size(F.filter("_cuts", lambda cut: cut < F.col("_place"))).alias("_piece")))
    slots = numbered(sent, "_piece", "_again", math.ceil(max(sizes.max(), 1) / (4 * task_rows)))
    return slots.select("row.*", F.floor(F.col("_piece") / pieces).cast("int").alias("shard"),
                        (F.element_at(starts, F.col("_piece") + 1) + F.col("_place") - 1).alias("slot"))
