"""Whitening of vectors by block Golub-Kahan-Lanczos bidiagonalisation.

With X the centred rows, each step takes one pass over them. A task multiplies its
rows by a block V of directions, which gives its part of U = XV, and multiplies that by
the same rows again, which gives its part of X'U. Only the sums, some numbers per
dimension, leave the tasks. U is never stored: it is X times a combination of the
directions so far, so its products with earlier blocks follow from these sums, and a
lost executor loses nothing. Both sides are orthogonalised against all earlier blocks.

The singular values of the small block-bidiagonal matrix are the deviations along the
principal components. Steps end when the wanted ones stand still, at the latest when
the blocks fill the space. A block holds more directions than components are wanted, so
components with exactly the same variance are all found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from topicpulse.llm.frames import read
from topicpulse.llm.vectors import is_finite, matrix, scaled_floor
from topicpulse.workspace import saved

COMPONENTS = 8
DIRECTIONS = 16
#: Shares of the largest deviation below which a remainder counts as rounding.
SETTLED = 1e-14
NOTHING = 1e-7


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``rows`` vectors; ``axes`` has one column for each, by falling variance."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.rows) @ self.axes / np.sqrt(self.variances)


def summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the array that ``part`` returns for some of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(matrix(batch.column(0))).ravel()
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "x"])

    parts = vectors.select(column).mapInArrow(run, f"i long, x {kind}")
    return np.array([x for _, x in sorted(map(tuple, parts.groupBy("i").agg(F.sum("x")).collect()))])


def _orthogonal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # once more for what rounding left
        block = block - basis @ (basis.T @ block)
    return block


def bidiagonalised(
    product: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors; ``product`` returns X'XV for a block V."""
    width = min(dimension, max(DIRECTIONS, wanted))
    block = np.linalg.qr(np.random.default_rng(dimension).normal(size=(dimension, width)))[0]
    right = np.empty((dimension, 0))
    mixes, backs = np.empty((dimension, 0)), np.empty((dimension, 0))  # U = X @ mix and X'U
    small = np.empty((0, 0))
    link = np.empty((0, width))  # what the last U has in common with X @ block
    while True:
        right = np.column_stack([right, block])
        mix, back = block, product(block)
        for _ in range(2):
            shares = mixes.T @ back  # products of X @ block with each earlier U
            mix, back = mix - mixes @ shares, back - backs @ shares
        squares, turn = np.linalg.eigh((mix.T @ back + back.T @ mix) / 2)
        lengths = np.sqrt(np.maximum(squares, 0))
        largest = max(lengths.max(), np.abs(small).max(initial=0))
        lengths[lengths <= NOTHING * largest] = 0
        scale = turn * np.divide(1, lengths, out=np.zeros_like(lengths), where=lengths > 0)
        mixes, backs = np.column_stack([mixes, mix @ scale]), np.column_stack([backs, back @ scale])
        before, now = small.shape[0], block.shape[1]
        grown = np.zeros((before + now, before + now))
        grown[:before, :before] = small
        grown[before - len(link) : before, before:] = link
        grown[before:, before:] = lengths[:, None] * turn.T
        small = grown
        rest = _orthogonal(backs[:, -now:], right)
        block, sizes, mixed = np.linalg.svd(rest, full_matrices=False)
        left, values, inner = np.linalg.svd(small)
        errors = np.linalg.norm(sizes[:, None] * (mixed @ left[-now:, :wanted]), axis=0)
        kept = sizes > SETTLED * largest
        if not kept.any() or right.shape[1] == dimension or len(values) >= wanted and errors.max() <= SETTLED * largest:
            return values[:wanted], right @ inner.T[:, :wanted]
        block = _orthogonal(block[:, kept][:, : dimension - right.shape[1]], right)
        block = np.linalg.qr(block)[0]
        link = backs[:, -now:].T @ block


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows; ``column`` holds arrays of finite numbers, all of one length.

    There are fewer components if the vectors vary in fewer directions, and the result
    is None without any row.
    """
    rows = vectors.count()
    if not rows:
        return None
    kind = vectors.schema[column].dataType.elementType.simpleString()
    sums = summed(vectors, column, lambda m: m.sum(axis=0), kind)
    mean = sums / rows

    def product(block: np.ndarray) -> np.ndarray:
        def part(some: np.ndarray) -> np.ndarray:
            centred = some - mean
            return centred.T @ (centred @ block)

        return summed(vectors, column, part, "double").reshape(block.shape)

    total = summed(vectors, column, lambda m: ((m - mean) ** 2).sum(keepdims=True), "double")[0]
    values, axes = bidiagonalised(product, len(mean), components) if total > 0 else (np.empty(0), np.empty((len(mean), 0)))
    real = values > NOTHING * np.sqrt(total)
    return Whitening(rows, sums, axes[:, real], values[real] ** 2 / rows, total / rows)


def with_whitened(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """``row`` (all columns) and ``whitened``, the vector's place along each component in deviations."""
    source = vectors.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = fitted.apply(matrix(batch.column(0).field(column)))
                ends = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["row", "whitened"])

    return source.mapInArrow(run, StructType([source.schema["row"], StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(vectors: DataFrame, column: str, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    k = len(fitted.variances)

    def part(some: np.ndarray) -> np.ndarray:
        places = fitted.apply(some)
        return np.concatenate([places.sum(axis=0), (places.T @ places).ravel()])

    sums = summed(vectors, column, part, "double") / fitted.rows
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's place along the eight main components of all, in units of deviation.

    Vectors are taken in steps of 1/1024. Those that are null or empty, or hold null or
    non-finite numbers, are left out, and so are those of another length than most.
    ``deviation`` is null where it is too large for a long. Repeated rows count and are
    returned each. Without variance, or without rows, the result is empty.
    """
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = read(spark, tables_dir, "embeddings").where(is_finite("embedding"))
    lengths = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], result)
    usual = vectors.where(F.size("embedding") == lengths["size"])
    steps = saved(usual.select("vec_id", scaled_floor("embedding", 1024, 100_000).alias("x")))
    fitted = fit_whitening(steps, "x")
    if not len(fitted.variances):
        return spark.createDataFrame([], result)
    off = F.zip_with("x", F.lit(fitted.sums.tolist()), lambda x, s: x * fitted.rows - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    places = with_whitened(steps.select("vec_id", "x", deviation.alias("deviation")), "x", fitted)
    shares = F.lit((fitted.variances / fitted.total_variance).tolist())
    return places.select("row.vec_id", "row.deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("i")).alias("explained"),
        F.lit(identity_error(steps, "x", fitted)).alias("identity_error"),
    )
