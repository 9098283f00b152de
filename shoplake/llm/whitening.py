"""Whiten vectors: turn them so that their entries are uncorrelated and vary
equally, the directions of most variance first.

Each different vector counts once.  The centred vectors are indexed into the
blocks of a distributed matrix; its transpose times itself is the scatter
matrix, which is as small as a vector is wide and whose eigenvectors are found
on the driver.  A second product projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import config
from shoplake.llm.frames import without

BLOCK_ROWS = 1024
# Row blocks that one task multiplies at once.
TASK_BLOCKS = 16


@dataclass(frozen=True)
class Whitening:
    """What the different vectors have in common, and how to whiten them."""
    count: int  # of different vectors
    sums: list  # of each entry over them
    variances: np.ndarray  # along the components, falling
    total: float  # variance in all directions
    matrix: np.ndarray  # a column for each component
    error: float  # largest entry of the whitened vectors' covariance less the identity


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def entry_sums(vectors: DataFrame) -> list:
    """Sum of each entry over all vectors; exact for whole numbers."""
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    return [row["sum"] for row in sorted(sums, key=lambda row: row["pos"])]


def off_mean(count: int, sums: list) -> Column:
    """``count`` times the vector less the mean: exact for whole numbers."""
    return F.transform(F.arrays_zip(F.col("vector").alias("x"), F.lit(sums).alias("s")),
                       lambda entry: entry["x"] * count - entry["s"])


def in_blocks(rows: DataFrame, count: int, sums: list) -> BlockMatrix:
    """The rows ``index, vector`` less their mean, as a distributed matrix."""
    entries = F.transform(off_mean(count, sums), lambda x: x.cast("double") / count)
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(entries).alias("row")), "row")
    return IndexedRowMatrix(vectors, 0, len(sums)).toBlockMatrix(BLOCK_ROWS, len(sums))


def covariance(blocks: BlockMatrix, count: int) -> np.ndarray:
    """Covariance of centred rows: the matrix turned and multiplied by itself.
    Groups of row blocks are multiplied apart, so that no task sees all."""
    groups = 1 + blocks.numRows() // (BLOCK_ROWS * TASK_BLOCKS)
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, groups)
    scatter = BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()
    return (scatter + scatter.T) / (2 * count)


def project(blocks: BlockMatrix, matrix: np.ndarray) -> DataFrame:
    """``index`` and ``vector`` of the rows times a small matrix."""
    small = Matrices.dense(*matrix.shape, matrix.ravel("F").tolist())
    whole = BlockMatrix(SparkSession.active().sparkContext.parallelize([((0, 0), small)], 1), *matrix.shape)
    product = blocks.multiply(whole).toIndexedRowMatrix()
    return (callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
            .select("index", vector_to_array("vector").alias("vector")))


def whiten(vectors: DataFrame, components: int) -> tuple[DataFrame, Whitening | None]:
    """Add ``whitened``, up to ``components`` entries by falling variance, to
    each row with a ``vector`` of whole numbers or doubles.

    Rows whose vector is null, empty or holds anything but finite numbers are
    left out; repeated rows stay.  Directions without any variance can't be
    scaled and are left out, so equal vectors only have an empty ``whitened``.
    An empty table gives an empty one, and no ``Whitening``.  Vectors of
    different lengths are an error.  An older column ``whitened`` is replaced.
    """
    rows = without(vectors, "whitened").where(finite(F.col("vector")))
    ids = F.monotonically_increasing_id()
    different = config.stored(rows.select("vector").distinct().withColumn("id", ids), "vectors")
    part, place = F.shiftrightunsigned("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    seen = different.agg(F.count("*").alias("count"), F.max(place).alias("last"), F.min(F.size("vector")).alias("least"),
                         F.max(F.size("vector")).alias("most")).first()
    if not seen["count"]:
        return rows.withColumn("whitened", F.array().cast("array<double>")), None
    if seen["least"] != seen["most"]:
        raise ValueError(f"vectors have {seen['least']} to {seen['most']} entries")
    count, different = seen["count"], different.select("vector", (part * (seen["last"] + 1) + place).alias("index"))

    sums = entry_sums(different)
    blocks = in_blocks(different, count, sums)
    variances, directions = np.linalg.eigh(covariance(blocks, count))
    variances, directions, total = variances[::-1], directions[:, ::-1], float(variances.sum())
    kept = min(components, int((variances > total * len(variances) * np.finfo(float).eps).sum()))
    matrix, error = directions[:, :kept] / np.sqrt(variances[:kept]), 0.0
    if kept:
        whitened = config.stored(project(blocks, matrix).join(different.select("index"), "index"), "whitened")
        error = float(np.abs(covariance(in_blocks(whitened, count, entry_sums(whitened)), count) - np.eye(kept)).max())
        different = different.join(whitened.withColumnRenamed("vector", "whitened"), "index")
    else:
        different = different.withColumn("whitened", F.array().cast("array<double>"))
    found = Whitening(count, sums, variances[:kept], total, matrix, error)
    return rows.join(different.drop("index"), "vector").select(*[f"`{c}`" for c in rows.columns], "whitened"), found
