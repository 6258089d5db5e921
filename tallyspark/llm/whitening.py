"""Embeddings turned into coordinates that are uncorrelated and have the same spread, by principal components.

Spark's distributed block matrices do the work on rows. The centred vectors are the rows of a matrix, cut into blocks.
Its transpose times itself is the scatter, a matrix of the size of one vector squared, whose eigenvectors are found on
the driver. The blocks times the eigenvectors, scaled, are the whitened vectors.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import numbered, written
from tallyspark.sources.tables import read_table

#: Components kept, and numbers in a block.
COMPONENTS, BLOCK_NUMBERS = 32, 1 << 18
#: Pairs of blocks that one task multiplies and adds up.
BLOCKS_PER_TASK = 8


def fixed_point(vector: Column | str, scale: int = 64, shift: int = 1_000_000) -> Column:
    """``floor(scale * entry) + shift`` for each entry as 64-bit integers; NULL if the vector or an entry is missing or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(finite, F.transform(v, lambda c: F.floor(c.cast("double") * scale) + shift))


def _block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """``rows`` (``index``: long from 0, ``entries``: ``width`` doubles) in blocks of consecutive rows."""
    vectors = rows.select("index", array_to_vector("entries").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), 0, width)
    return matrix.toBlockMatrix(max(1, BLOCK_NUMBERS // width), width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself.

    The product is one block, and the plain call would compute it in one task. Splitting the rows over tasks that add
    up their own products first is a further argument that only the method in the JVM takes.
    """
    turned, tasks = matrix.transpose(), -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; those that are zero but for rounding are left out."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    real = values > 100 * len(covariance) * np.finfo(float).eps * max(values[0], 0)
    return values[real], vectors[:, real]


def _sums(rows: DataFrame, column: str, width: int) -> list:
    return list(rows.agg(*(F.sum(F.get(column, F.lit(i))) for i in range(width))).first())


def _numbers(values: Iterable, kind: str) -> Column:
    return F.array(*(F.lit(v).cast(kind) for v in values))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row of ``vectors`` with the coordinates of its ``entries`` on the largest principal components.

    ``entries`` are 64-bit integers, such as ``fixed_point`` makes, so that sums are exact. New columns take the place of
    ``entries``: ``n`` (vectors), ``deviation`` (sum of the squares of ``n * entries - sums``), ``whitened`` (one coordinate for
    each component, most spread first), ``explained`` (the components' shares of the variance) and ``identity_error``: by how much the
    covariance of ``whitened`` differs from the identity, at most.

    Rows without a vector are left out, and so are those that have another length than most vectors. Components along
    which all vectors agree don't exist. Equal vectors, ids and missing ids count each by themselves. Columns with the new names
    are replaced. An empty table gives an empty result. The driver holds one matrix with a row and a column for each entry of a vector.
    """
    vectors = vectors.drop("n", "deviation", "whitened", "explained", "identity_error")
    kept = vectors.where(F.size("entries") > 0)
    widths = kept.groupBy(F.size("entries").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths["width"] if widths else 0
    rows = written(numbered(kept.where(F.size("entries") == width).select(F.struct("*").alias("row")), [], [], "index", "n"), "vectors")
    rows = rows.withColumn("entries", F.col("row.entries"))
    n = widths["count"] if widths else 0

    sums = _numbers(_sums(rows, "entries", width), "long") if n else F.array().cast("array<long>")
    off = F.zip_with("entries", sums, lambda x, s: x * F.col("n") - s)
    centred = rows.select("index", F.transform(off, lambda c: c.cast("double") / F.col("n")).alias("entries"))
    values, trace, projected = np.empty(0), 1.0, None
    if n:
        matrix = _block_matrix(centred, width)
        covariance = scatter(matrix) / n
        trace = float(np.trace(covariance))
        values, directions = principal_components(covariance, components)
    if len(values):
        by = DenseMatrix(width, len(values), (directions / np.sqrt(values)).ravel(order="F"))
        block = vectors.sparkSession.sparkContext.parallelize([((0, 0), by)], 1)
        product = matrix.multiply(BlockMatrix(block, width, len(values))).toIndexedRowMatrix()
        projected = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
        projected = written(projected.select("index", vector_to_array("vector").alias("entries")), "whitened")
        means = _numbers([s / n for s in _sums(projected, "entries", len(values))], "double")
        again = projected.select("index", F.zip_with("entries", means, lambda z, m: z - m).alias("entries"))
        error = float(np.abs(scatter(_block_matrix(again, len(values))) / n - np.eye(len(values))).max())
        found = projected.select(F.col("index").alias("its_index"), F.col("entries").alias("whitened"))
        rows = rows.join(found, F.col("index") == F.col("its_index"))
    else:
        error = 0.0
        rows = rows.withColumn("whitened", F.array().cast("array<double>"))
    return rows.select(
        *(F.col("row")[c].alias(c) for c in vectors.columns if c != "entries"),
        "n",
        F.aggregate(off, F.lit(0).cast("long"), lambda total, c: total + c * c).alias("deviation"),
        "whitened",
        _numbers((values / trace).tolist(), "double").cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each vector of ``embeddings`` and principal component, with the vector's coordinate there."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", fixed_point("embedding").alias("entries"))
    both = F.arrays_zip("whitened", "explained")
    return whiten(vectors).select("vec_id", "n", "deviation", "identity_error", F.posexplode(both)).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )
