"""Whitening of vectors: uncorrelated components of unit variance.

The centred vectors form a distributed BlockMatrix. Its product with its own
transpose is the scatter matrix, whose eigenvectors are found on the driver; a second
product projects every row. Only matrices of dimension by dimension leave the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import SparkContext, StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlens.llm.numbering import number_rows
from navlens.session import stage_table

ROWS_PER_BLOCK = 2048
# Blocks whose products one task adds up.
BLOCKS_PER_TASK = 16


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor holds null, NaN or infinite entries, and has the commonest width.

    Of widths that are equally common the largest counts.
    """
    entry_is_odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    kept = rows.where(F.coalesce((F.size(vector) > 0) & ~entry_is_odd, F.lit(False)))
    width = kept.groupBy(F.size(vector).alias("w")).count().orderBy(F.desc("count"), F.desc("w")).first()
    return kept.where(F.size(vector) == (width.w if width else 0))


def _block_matrix(rows: DataFrame) -> BlockMatrix:
    """Columns ``place`` (consecutive) and ``v`` (array of doubles) as blocks of rows."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("place", array_to_vector("v").alias("v")), "v")
    width = len(rows.select("v").first().v)
    return IndexedRowMatrix(vectors, 0, width).toBlockMatrix(ROWS_PER_BLOCK, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself. The product is split along the rows, so no task gets all of them."""
    left, right = (m._java_matrix_wrapper for m in (matrix.transpose(), matrix))
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    width = matrix.numCols()
    product = BlockMatrix(left.call("multiply", right._java_model, splits), width, width)
    return product.toLocalMatrix().toArray()


def _times(matrix: BlockMatrix, factor: np.ndarray) -> DataFrame:
    """``place`` and ``v`` of the matrix times a small local one."""
    rows, cols = factor.shape
    local = DenseMatrix(rows, cols, factor.ravel(order="F"))
    other = BlockMatrix(SparkContext.getOrCreate().parallelize([((0, 0), local)], 1), rows, cols)
    product = matrix.multiply(other).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return found.toDF("place", "v").select("place", vector_to_array("v").alias("v"))


@dataclass
class Whitening:
    """What was learned from ``count`` vectors; the components have falling variances."""

    count: int
    sums: list[int | float]
    projection: np.ndarray  # dimensions by components, each column scaled to unit variance
    explained: list[float]  # share of the total variance of each component
    identity_error: float  # largest deviation of the whitened vectors' covariance from the identity

    def centred(self, vector: Column) -> Column:
        means = F.array(*[F.lit(float(s) / self.count) for s in self.sums])
        return F.zip_with(vector, means, lambda c, mean: c.cast("double") - mean)


def fit(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """Learn a whitening in which every distinct vector counts once; None without vectors.

    ``vectors`` must be as ``finite_vectors`` leaves them. There are as many
    components as asked for, dimensions, or directions in which the vectors differ
    at all, whichever is least.
    """
    distinct = stage_table(vectors.select(F.col(vector).alias("x"), F.lit("").alias("all")).distinct(), "distinct-vectors")
    first = distinct.first()
    if first is None:
        return None
    width = len(first.x)
    totals = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(width)]).first()
    model = Whitening(totals[0], list(totals[1:]), np.empty((width, 0)), [], 0.0)
    rows = stage_table(number_rows(distinct, "all").select("place", model.centred(F.col("x")).alias("v")), "centred")
    matrix = _block_matrix(rows).persist(StorageLevel.DISK_ONLY)  # products read it several times
    variances, directions = np.linalg.eigh(_scatter(matrix) / model.count)
    total = variances.sum()
    chosen = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > 1e-12 * total > 0]
    if chosen:
        model.projection = directions[:, chosen] / np.sqrt(variances[chosen])
        model.explained = (variances[chosen] / total).tolist()
        whitened = _block_matrix(stage_table(_times(matrix, model.projection), "whitened"))
        model.identity_error = float(np.abs(_scatter(whitened) / model.count - np.eye(len(chosen))).max())
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    return model


def whiten(vectors: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, the array of their components.

    Rows that repeat stay apart; input columns called ``whitened``, ``place`` or
    ``size`` are replaced.
    """
    plain = vectors.drop("whitened", "place", "size")
    if not model.explained or plain.isEmpty():
        return plain.withColumn("whitened", F.array().cast("array<double>"))
    rows = stage_table(number_rows(plain.withColumn("_all", F.lit("")), "_all").drop("_all", "size"), "numbered-vectors")
    found = _times(_block_matrix(rows.select("place", model.centred(F.col(vector)).alias("v"))), model.projection)
    return rows.join(found.withColumnRenamed("v", "whitened"), "place").drop("place")
