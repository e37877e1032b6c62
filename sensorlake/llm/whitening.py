"""Whitening of embeddings with distributed block matrices.

Vectors are turned into whole numbers first, so that counts and sums are exact.
The centred rows are multiplied block by block on the cluster; only the
covariance, whose size depends on the vectors' dimensions and not on the number
of rows, comes to the driver for its eigenvectors. The rows are then projected
by another block multiplication.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import store

STEPS_PER_UNIT = 256
ROWS_PER_BLOCK = 4096
COLUMNS_PER_BLOCK = 1024
# Row blocks whose products are summed in one task.
BLOCKS_PER_TASK = 16
# Directions with a smaller share of the largest variance than this hold rounding noise only.
NO_VARIANCE = 1e-12


def whole_numbers(vector: Column, steps: int = STEPS_PER_UNIT) -> Column:
    """The entries in steps of one ``steps``-th, rounded down."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * steps))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry.cast("double")) < float("inf")))
    return vector.isNotNull() & finite


def _numbered(table: DataFrame) -> DataFrame:
    """``table``, written once, with a gapless ``index`` from 0 that stays the same however often it is read."""
    rows = store(table.withColumn("place", F.monotonically_increasing_id()), "whitening_rows")
    task = F.shiftright("place", 33)
    # One row for each task that wrote.
    sizes = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), task == F.col("task")).select(
        *table.columns, (F.col("start") + within).alias("index")
    )


def _matrix(rows: DataFrame, values: Column, n_rows: int, n_columns: int, block: tuple[int, int]) -> BlockMatrix:
    vectors = rows.select("index", array_to_vector(values).alias("vector"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n_rows, n_columns)
    return indexed.toBlockMatrix(*block)


def _scatter(centred: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix, with the products summed in many tasks."""
    java = centred._java_matrix_wrapper
    splits = max(1, centred.numRowBlocks // BLOCKS_PER_TASK)
    turned = centred.transpose()
    product = turned._java_matrix_wrapper.call("multiply", java._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def _directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The strongest eigenvalues, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    return np.maximum(values, 0), vectors * np.sign(largest)


def _identity_error(whitened: DataFrame, components: list[int]) -> float:
    """How far the covariance of the whitened columns is from the identity, at its worst entry."""
    pairs = [(i, j) for i in components for j in components if i <= j]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten_vectors(table: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """Every row with a usable vector, projected on the strongest directions and scaled to unit variance.

    Mean and covariance are taken over the distinct vectors, so copies don't
    weigh more. Columns: ``row`` (the input row, whole, so its names can't
    clash), ``n`` (distinct vectors), ``deviation`` (squared distance of the
    vector from the mean, times n squared, exact), ``whitened`` (one entry for
    each component), ``explained`` (each component's share of all variance) and
    ``identity_error`` (largest error of the whitened covariance).

    Rows whose vector is missing, or holds a missing or non-finite entry, are
    left out. Repeated rows stay. Shorter vectors count as ending in zeros. A
    component without variance is missing in every row, as is its share when
    all vectors are equal. An empty table gives an empty result.

    The driver keeps one matrix of the vectors' dimensions squared, and plans
    one entry for every block of 4,096 rows.
    """
    spark = table.sparkSession
    usable = table.where(_usable(F.col(vector))).select(F.struct("*").alias("row"), whole_numbers(F.col(vector)).alias("x"))
    rows = _numbered(usable)
    n_rows, dims = rows.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), dims - F.size("x"))))

    distinct = store(rows.groupBy("x").agg(F.min("index").alias("index")), "whitening_distinct")
    n = distinct.count()
    sums = [row["total"] for row in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    if not sums:
        nothing = F.array().cast("array<double>")
        return rows.select(
            "row", F.lit(n).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
            nothing.alias("whitened"), nothing.alias("explained"), F.lit(None).cast("double").alias("identity_error"),
        )

    means = F.lit([total / n for total in sums])
    centred = F.zip_with("x", means, lambda entry, mean: entry - mean)
    block = (ROWS_PER_BLOCK, min(dims, COLUMNS_PER_BLOCK))
    covariance = _scatter(_matrix(distinct, centred, n_rows, dims, block)) / n
    values, vectors = _directions(covariance, components)
    varied = values > NO_VARIANCE * max(values[0], NO_VARIANCE)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)
    weights = spark.createDataFrame(
        [(i, line.tolist()) for i, line in enumerate(vectors * scale)], "index long, line array<double>"
    )
    projection = _matrix(weights, F.col("line"), dims, len(values), (block[1], len(values)))
    projected = _matrix(rows, centred, n_rows, dims, block).multiply(projection).toIndexedRowMatrix()
    whitened = store(
        callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select(
            F.col("index").alias("at"), vector_to_array("vector").alias("whitened")
        ),
        "whitened",
    )
    known = [i for i in range(len(values)) if varied[i]]
    error = _identity_error(whitened.join(distinct, F.col("at") == F.col("index"), "semi"), known) if known else None

    def exact(value) -> Column:
        return F.lit(Decimal(value)).cast("decimal(38,0)") if isinstance(value, int) else value.cast("decimal(38,0)")

    def total(entries: Column) -> Column:
        return F.aggregate(entries, F.lit(0).cast("long"), lambda so_far, entry: so_far + entry)

    squares = total(F.transform("x", lambda entry: entry * entry))
    products = total(F.zip_with("x", F.lit(sums).cast("array<long>"), lambda entry, of: entry * of))
    deviation = exact(n * n) * exact(squares) - exact(2 * n) * exact(products) + exact(sum(s * s for s in sums))
    all_variance = float(np.trace(covariance))
    shares = [float(v) / all_variance if known else None for v in values]
    return rows.join(whitened, F.col("index") == F.col("at")).select(
        "row",
        F.lit(n).cast("long").alias("n"),
        deviation.cast("decimal(38,0)").alias("deviation"),
        F.array(*[F.col("whitened")[i] if varied[i] else F.lit(None).cast("double") for i in range(len(values))]).alias("whitened"),
        F.array(*[F.lit(share).cast("double") for share in shares]).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
