"""Whiten embeddings: turn them so that their components are uncorrelated, and scale each to variance 1.

Entries are first rounded to whole multiples of 1/256, so that sums over any number of rows
are exact.  The distinct vectors, centred, form a distributed block matrix.  Its product with
its own transpose is the scatter matrix, whose side is the length of a vector; its
eigenvectors are found on the driver.  Another block product turns and scales the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.session import cut_lineage

#: Steps of a whole number that an entry is rounded down to.
STEPS = 256

#: Rows in a block, and blocks that one task of a product adds up.
BLOCK_ROWS, TASK_BLOCKS = 1024, 64

#: Eigenvalues below this share of the largest are rounding errors of zero.
LEAST_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class Whitened:
    """rows: vec_id, deviation and the array whitened.  n: distinct vectors; explained: each component's share of the variance."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def rounded(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable vectors as whole numbers: vec_id, x.

    Null vectors, and those with null or non-finite entries, are left out; so are vectors whose
    length isn't the most frequent one (the longest of equally frequent ones).
    """
    entry_ok = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    usable = vectors.select(vectors[id_column].alias("vec_id"), vectors[vector_column].cast("array<double>").alias("v")).where((F.size("v") > 0) & entry_ok)
    x = cut_lineage(usable.select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS)).alias("x")), "rounded_vectors")
    length = x.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return x.where(F.size("x") == (length["length"] if length else 0))


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``row``, which counts the rows from 0 without gaps."""
    placed = cut_lineage(rows.withColumn("place", F.monotonically_increasing_id()), "placed_rows")
    task = F.shiftright("place", 33)
    sizes = placed.groupBy(task.alias("task")).count().orderBy("task").collect()  # one row a task
    before = np.cumsum([0, *[s["count"] for s in sizes]]).tolist()
    starts = placed.sparkSession.createDataFrame([(s["task"], b) for s, b in zip(sizes, before)], "task long, before long")
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("task", task).join(F.broadcast(starts), "task").withColumn("row", F.col("before") + within).drop("task", "place", "before")


def block_matrix(rows: DataFrame, values: str) -> BlockMatrix:
    """The rows (``row`` and an array of doubles) as blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(F.col(values)).alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK_ROWS, BLOCK_ROWS)


def product(left: BlockMatrix, right: BlockMatrix) -> BlockMatrix:
    """left * right, with the blocks along the inner side dealt out to several tasks."""
    splits = -(-left.numColBlocks // TASK_BLOCKS)
    found = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(found, left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> Whitened:
    """Whiten all usable vectors (see ``rounded``) onto the strongest ``components``.

    Mean and covariance are those of the distinct vectors, each taken once.  Repeated ids and
    vectors each keep their row.  Components without variance are left out, so a table
    with fewer than two different vectors gives rows without any.  ``deviation`` is n^2 times a
    vector's squared distance from the mean, exact, and null beyond 64 bits.
    """
    x = rounded(vectors, id_column, vector_column)
    fit = cut_lineage(numbered(x.select("x").distinct()), "distinct_vectors")
    sums = fit.select(F.posexplode("x").alias("k", "c")).groupBy("k").agg(F.sum("c").alias("s"), F.count(F.lit(1)).alias("n")).orderBy("k").collect()
    n, total = (sums[0]["n"], [r["s"] for r in sums]) if sums else (0, [])
    if n < 2:
        nothing = F.array().cast("array<double>")
        return Whitened(x.select("vec_id", F.lit(0).cast("long").alias("deviation"), nothing.alias("whitened")), n, [], 0.0)

    mean = F.array(*[F.lit(s / n) for s in total])
    centred = cut_lineage(fit.select("row", F.zip_with("x", mean, lambda c, m: c - m).alias("centred")), "centred_vectors")
    blocks = block_matrix(centred, "centred")
    covariance = product(blocks.transpose(), blocks).toLocalMatrix().toArray() / n  # as wide as a vector
    values, directions = np.linalg.eigh(covariance)
    strongest = [k for k in np.argsort(-values)[:components] if values[k] > LEAST_EIGENVALUE * values.max()]
    turn = directions[:, strongest] / np.sqrt(values[strongest])
    spark = x.sparkSession
    width = BLOCK_ROWS  # columns of a block of the centred rows
    pieces = [((k // width, 0), DenseMatrix(len(part), turn.shape[1], part.ravel(order="F"))) for k in range(0, len(turn), width) for part in [turn[k : k + width]]]
    projected = product(blocks, BlockMatrix(spark.sparkContext.parallelize(pieces, 1), width, BLOCK_ROWS, *turn.shape))
    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    white = cut_lineage(found.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened")), "whitened_vectors")

    # What the covariance of the result lacks to the identity.
    w = [F.col("whitened")[k] for k in range(len(strongest))]
    errors = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i in range(len(w)) for j in range(i, len(w))]
    error = white.agg(F.array_max(F.array(*errors)).alias("e")).first()["e"]

    exact = F.zip_with("x", F.array(*[F.lit(s).cast("decimal(38,0)") for s in total]), lambda c, s: c.cast("decimal(19,0)") * n - s)
    square = F.aggregate(exact, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d.try_cast("decimal(18,0)") * d.try_cast("decimal(18,0)")).cast("decimal(38,0)"))
    known = fit.join(white, "row").select("x", square.try_cast("long").alias("deviation"), "whitened")
    rows = x.join(cut_lineage(known, "whitened_values"), "x").select("vec_id", "deviation", "whitened")
    return Whitened(rows, n, [float(values[k] / np.trace(covariance)) for k in strongest], float(error))
