"""Whitening of embeddings: directions of falling variance, each scaled to a variance of 1.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors. Every step
multiplies the vectors by one direction and their transpose by the result, in a single pass over
cached blocks of rows, and only sums as long as one vector reach the driver. The singular values of
the small bidiagonal matrix that the steps leave are the deviations of the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A direction whose share of all variance is below this counts as having none.
NO_VARIANCE = 1e-13
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """``components`` are rows of unit length by falling variance; ``explained`` is each one's share of it."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def complete(vector: Column) -> Column:
    """True for a vector with entries, none of them null or non-finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def sums_of(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """Sum over all batches of ``rows`` of the ``width`` numbers that ``part`` finds in each."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64 if kind == "long" else float)
        for batch in batches:
            total += part(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(total)], ["place", "value"])

    partial = rows.mapInArrow(add_up, f"place int, value {kind}").repartition(4, "place")
    total = np.zeros(width, np.int64 if kind == "long" else float)
    for row in partial.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row.place] = row.value
    return total


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def _blocks(vectors: DataFrame, mean: np.ndarray) -> DataFrame:
    """The centred vectors as binary blocks of rows, in double precision."""
    rows = max(1, _BLOCK_BYTES // (8 * len(mean)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                centred = _matrix(batch.column(0).slice(start, rows)) - mean
                yield pa.RecordBatch.from_arrays([pa.array([centred.tobytes()], pa.binary())], ["block"])

    return vectors.mapInArrow(pack, "block binary")


def _of_blocks(part: Callable[[np.ndarray], np.ndarray], dimensions: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    return lambda batch: sum(part(np.frombuffer(b.as_buffer()).reshape(-1, dimensions)) for b in batch.column(0))


def bidiagonal(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dimensions: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Golub-Kahan-Lanczos bidiagonalisation of a matrix X that only ``product`` can see.

    ``product(w)`` gives XᵀXw and the squared length of Xw. Returned are an orthogonal V (its columns)
    and an upper bidiagonal B, so that XᵀX = V BᵀB Vᵀ. A left vector u is never held: it is Xw for a
    short w, and its products with earlier left vectors follow from their Xᵀu. Where the space of a
    starting vector is used up, as repeated singular values make it, a fresh one continues.
    ``scale`` is the Frobenius norm of X.
    """
    random = np.random.default_rng(7)
    right = np.zeros((dimensions, dimensions))  # columns v
    short = np.zeros((dimensions, dimensions))  # columns w with u = Xw
    back = np.zeros((dimensions, dimensions))  # columns Xᵀu
    found = np.zeros((dimensions, dimensions))
    tiny = 1e-14 * scale

    def fresh(k: int) -> np.ndarray:
        v = random.standard_normal(dimensions)
        for _ in range(3):
            v -= right[:, :k] @ (right[:, :k].T @ v)
            v /= np.linalg.norm(v)
        return v

    v, beta = fresh(0), 0.0
    for k in range(dimensions):
        right[:, k] = v
        w = v - beta * short[:, k - 1] if k else v
        for _ in range(2):
            w = w - short[:, :k] @ (back[:, :k].T @ w)
        into, squared = product(w)
        alpha = np.sqrt(squared)
        if alpha > tiny:
            short[:, k], back[:, k], found[k, k] = w / alpha, into / alpha, alpha
        rest = back[:, k].copy()
        for _ in range(2):
            rest -= right[:, : k + 1] @ (right[:, : k + 1].T @ rest)
        beta = float(np.linalg.norm(rest))
        if k + 1 == dimensions:
            break
        if beta > tiny:
            v, found[k, k + 1] = rest / beta, beta
        else:
            v, beta = fresh(k + 1), 0.0
    return right, found


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit the first ``components`` directions to the one column of ``vectors``, an array of numbers.

    All rows count, each time they occur; vectors that are not :func:`complete`, or not as long as
    the commonest (longest of equally common) length, are left out. Directions without variance
    are not returned, so there may be fewer. Without any usable vector the result is None.
    One pass over the vectors is made for each of their dimensions.
    """
    column = vectors.columns[0]
    vectors = vectors.select(F.col(column).cast("array<double>").alias("v")).where(complete(F.col("v")))
    lengths = vectors.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    size, count = lengths["length"], lengths["count"]
    vectors = vectors.where(F.size("v") == size)
    mean = sums_of(vectors, lambda batch: _matrix(batch.column(0)).sum(axis=0), size) / count
    mean += sums_of(vectors, lambda batch: (_matrix(batch.column(0)) - mean).sum(axis=0), size) / count
    blocks = _blocks(vectors, mean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = float(sums_of(blocks, _of_blocks(lambda x: np.array([np.vdot(x, x)]), size), 1)[0])

        def product(w: np.ndarray) -> tuple[np.ndarray, float]:
            def part(x: np.ndarray) -> np.ndarray:
                u = x @ w
                return np.append(u @ x, u @ u)

            sums = sums_of(blocks, _of_blocks(part, size), size + 1)
            return sums[:-1], sums[-1]

        right, found = bidiagonal(product, size, np.sqrt(total))
        _, values, turned = np.linalg.svd(found)
        kept = min(components, int((values**2 > NO_VARIANCE * total).sum())) if total else 0
        directions, deviations = (right @ turned[:kept].T).T, values[:kept] / np.sqrt(count)
        error = 0.0
        if kept:
            scaled = directions.T / deviations

            def moments(x: np.ndarray) -> np.ndarray:
                y = x @ scaled
                return np.append((y.T @ y).ravel(), y.sum(axis=0))

            sums = sums_of(blocks, _of_blocks(moments, size), kept * kept + kept) / count
            middle = sums[kept * kept :]
            error = float(np.abs(sums[: kept * kept].reshape(kept, kept) - np.outer(middle, middle) - np.eye(kept)).max())
        return Whitening(count, mean, directions, deviations, values[:kept] ** 2 / total if total else values[:0], error)
    finally:
        blocks.unpersist()


def whiten(vector: Column, model: Whitening) -> Column:
    """A vector's whitened coordinates; null for a vector that can't take part in the fit."""
    scaled, mean = model.components.T / model.deviations, model.mean

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        known = vectors.is_valid().to_numpy(zero_copy_only=False)
        found = (_matrix(vectors.drop_null()) - mean) @ scaled if known.any() else np.zeros((0, scaled.shape[1]))
        ends = np.append(0, np.cumsum(known) * scaled.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()), mask=pa.array(~known))

    usable = complete(vector) & (F.size(vector) == len(mean))
    return project(F.when(usable, vector.cast("array<double>")))


COORDINATES = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coordinates of every embedding on up to 32 components, one row each.

    Entries are fitted as whole steps of 1/64 above a million, so ``deviation``, the squared distance
    from the mean times the square of the count, is an exact number.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(complete(F.col("embedding"))).select("vec_id", steps.alias("steps"))
    model = fit_whitening(rows.select("steps"))
    if model is None:
        return spark.createDataFrame([], COORDINATES)
    size, n = len(model.mean), F.lit(model.count).cast("long")
    rows = rows.where(F.size("steps") == size)
    sums = sums_of(rows.select("steps"), lambda batch: _matrix(batch.column(0)).sum(axis=0), size, "long")
    off = F.zip_with("steps", F.lit(sums.tolist()).cast("array<long>"), lambda x, s: x * n - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    found = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whiten(F.col("steps"), model)).alias("place", "whitened"))
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
