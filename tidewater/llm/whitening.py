"""Whitening of embedding vectors by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix that no task holds. Each pass over them sums the products of their
dimensions (a Gram matrix, as large as the dimensions allow), whose Cholesky factor makes the columns closer to
orthogonal when every row is solved against it. The factors of all passes multiply to the R of a QR decomposition,
which has the singular values and directions of the whole matrix without squaring its condition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

SCALE, OFFSET = 1024, 100_000
PASSES = 12
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """X with X @ upper = rows, for an upper triangular matrix."""
    out = np.empty_like(rows)
    for j in range(upper.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def cholesky(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """Upper factor of the Gram matrix of ``rows`` rows; a shift covers what rounding may take from its eigenvalues."""
    size = len(gram)
    shift = 11 * size * (rows + size + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass  # a direction without variance needs the shift
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def integers(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The vectors of a batch, entry c as floor(1024 c) + 100000."""
    values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, size) + OFFSET


def apart(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """n x - sums, exactly: the distance from the mean, n times."""
    if len(x) and n * int(np.abs(x).max()) >= 1 << 62:
        x, sums = x.astype(object), sums.astype(object)
    return x * n - sums


def centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    return (apart(x, sums, n) / n).astype(float)


def deviations(x: np.ndarray, sums: np.ndarray, n: int) -> list[int | None]:
    """The exact sum of squares of ``apart`` for every row; None where it needs more than 64 bits."""
    far = apart(x, sums, n)
    if len(far) and int(np.abs(far).max()) ** 2 * far.shape[1] >= 1 << 63:
        far = far.astype(object)
    return [int(d) if d < 1 << 63 else None for d in (far * far).sum(axis=1).tolist()]


def _summed(vectors: DataFrame, one: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: type) -> np.ndarray:
    """The sum over all batches of ``one``. Tasks add up what they read, then 32 tasks and one task the results, so that
    memory follows the number of dimensions alone."""
    row = lambda total: pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            total += one(batch)
        yield row(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part.as_py(), kind).reshape(shape)
        yield row(total)

    parts = vectors.select("embedding").mapInArrow(read, "total binary")
    found = parts.repartition(32).mapInArrow(add, "total binary").repartition(1).mapInArrow(add, "total binary").first()
    return np.frombuffer(found["total"], kind).reshape(shape) if found else np.zeros(shape, kind)


def directions(vectors: DataFrame, sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit directions (as columns) of the vectors about their mean."""
    size = len(sums)
    factors = np.eye(size)
    for k in range(PASSES):

        def gram(batch: pa.RecordBatch, factors: np.ndarray = factors) -> np.ndarray:
            rows = solve_rows(centred(integers(batch, size), sums, n), factors)
            return rows.T @ rows

        found = _summed(vectors, gram, (size, size), float)
        if not found.any():
            return np.zeros(size), np.eye(size)
        factors = cholesky(found, n, shifted=k == 0) @ factors
        # Done when the columns are orthonormal, or zero where the vectors don't vary.
        if np.abs(found @ found - found).max() < 1e-11:
            break
    _, lengths, rows = np.linalg.svd(factors)
    return lengths**2 / n, rows.T


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector's coordinates along the directions of most variance, each scaled to variance one.

    Needs vec_id and embedding; entries are taken as whole numbers, floor(1024 c) + 100000. One row per vector and
    component: ``deviation`` is the vector's exact squared distance from the mean times n squared (null beyond 64 bits),
    ``explained`` the component's share of the variance, ``identity_error`` how far the covariance of all results is from
    the identity. Left out are vectors that are null or empty, that hold a null, an entry that isn't finite or is a
    million or more in size, and those of another size than most. Directions without variance have no rows, so a
    single vector, or equal ones, give none.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < 1_000_000))
    vectors = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & usable)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size, n = sizes or (1, 0)
    vectors = vectors.where(F.size("embedding") == size)
    sums = _summed(vectors, lambda batch: integers(batch, size).sum(axis=0), (size,), np.int64)
    variances, axes = directions(vectors, sums, n) if n else (np.zeros(1), np.eye(1))
    kept = int((variances[:components] > variances[0] * 1e-20).sum())
    explained = variances[:kept] / max(variances.sum(), np.finfo(float).tiny)
    projection = axes[:, :kept] / np.sqrt(variances[:kept])
    white = lambda batch: centred(integers(batch, size), sums, n) @ projection
    error = 0.0
    if kept:
        means = _summed(vectors, lambda batch: white(batch).sum(axis=0), (kept,), float) / n
        spread = lambda batch: (lambda w: w.T @ w)(white(batch) - means)
        error = float(np.abs(_summed(vectors, spread, (kept, kept), float) / n - np.eye(kept)).max())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch, size)
            again, m = pa.array(np.repeat(np.arange(len(x)), kept)), len(x) * kept
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(again).cast(pa.int64()),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(m, n)),
                    pa.array(deviations(x, sums, n), pa.int64()).take(again),
                    pa.array((centred(x, sums, n) @ projection).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(m, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(read, WHITENED)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embedding vectors along their eight directions of most variance."""
    return whiten(read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"]))
