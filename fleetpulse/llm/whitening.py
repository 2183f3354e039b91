"""Whitening of embeddings: vectors projected on their principal components, each scaled to variance 1.

Vectors are whole numbers (:func:`fixed_point`), so sums, means and deviations
don't depend on the order of rows.  Every task reduces its centred rows to one
small triangle by QR, triangles are reduced in turn, and the last one, with as
many rows as the vectors have dimensions, is solved by
:mod:`fleetpulse.llm.bidiagonal`.  No covariance matrix is ever formed, which
would halve the digits of the small components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import ship_package
from fleetpulse.llm.bidiagonal import right_vectors
from fleetpulse.llm.tasks import summed, with_results

# Entries beyond this size count as this size, so that whole numbers stay within 64 bits.
LARGEST = 1 << 40
# Triangles that reach the driver at most.
TRIANGLES = 16


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry as ``floor(scale * entry) + offset``; null for a vector that holds a null, NaN or infinite entry."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    most = float(LARGEST)
    whole = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(most)), F.lit(-most))) + offset)
    return F.when(usable, whole)


@dataclass(frozen=True)
class Whitening:
    """What the fitted rows have in common.

    ``sums`` are exact totals by dimension over ``n`` rows, ``directions`` has one
    unit component a column by falling ``variances``, and ``trace`` is the
    variance over all dimensions.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float

    def offsets(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole parts and remainders of ``vectors`` less the mean: ``whole - rest / n``."""
        return vectors - self.sums // self.n, self.sums % self.n

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        whole, rest = self.offsets(vectors)
        return whole - rest / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """The exact squared length of ``n * vector - sums``; null where it exceeds 64 bits."""
        whole, rest = self.offsets(vectors)
        if len(whole) and float(self.n * (np.abs(whole).max() + 1.0)) ** 2 * max(1, whole.shape[1]) > 2.0**62:
            exact = ((whole.astype(object) * self.n - rest) ** 2).sum(axis=1)
            return pa.array([x if x < 1 << 63 else None for x in exact], pa.int64())
        return pa.array(((whole * self.n - rest) ** 2).sum(axis=1), pa.int64())


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of lists of ``width`` whole numbers as one row each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), width)


def commonest_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have; of several such lengths the largest."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count()
    found = sizes.where(F.col("size") > 0).agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return found or 0


def fit_whitening(vectors: DataFrame, column: str, width: int, components: int) -> Whitening | None:
    """Fit on all rows, whose ``column`` holds ``width`` whole numbers each; None without a direction that varies.

    Components without variance (as with fewer rows than dimensions, or with
    repeated dimensions) are left out.
    """
    ship_package(vectors.sparkSession)
    lists = vectors.select(column)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, total = n + len(batch), total + matrix(batch.column(0), width).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(width), "n": np.full(width, n), "total": total})

    # One row for each dimension.
    totals = lists.mapInArrow(add_up, "at long, n long, total long").groupBy("at").agg(F.sum("n"), F.sum("total")).collect()
    totals = np.array(sorted(map(tuple, totals)), np.int64).reshape(-1, 3)
    if not len(totals) or not totals[0, 1]:
        return None
    n, sums = int(totals[0, 1]), totals[:, 2]
    mean = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)

    def triangle(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for block in blocks:
            r = np.linalg.qr(np.concatenate([r, block]), mode="r")
        yield pa.RecordBatch.from_pydict({"r": [r.tobytes()]})

    def from_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return triangle(mean.centred(matrix(x.column(0), width)) for x in batches)

    def from_triangles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return triangle(np.frombuffer(r).reshape(-1, width) for x in batches for r in x.column(0).to_pylist())

    merged = lists.mapInArrow(from_rows, "r binary").repartition(TRIANGLES).mapInArrow(from_triangles, "r binary")
    last = np.concatenate([np.frombuffer(x.r).reshape(-1, width) for x in merged.collect()])
    last = np.concatenate([last, np.zeros((width, width))])  # at least as many rows as columns
    values, directions = right_vectors(np.linalg.qr(last, mode="r"))
    kept = min(components, int((values > values[0] * width * np.finfo(float).eps * 16).sum()))
    if not kept:
        return None
    return Whitening(n, sums, directions[:, :kept], values[:kept] ** 2 / n, float((values**2).sum() / n))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """The largest absolute entry of the whitened rows' covariance less the identity, measured over all rows."""
    width, k = model.directions.shape

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total, products = np.zeros(k), np.zeros((k, k))
        for batch in batches:
            found = model.whitened(matrix(batch.column(0), width))
            total, products = total + found.sum(axis=0), products + found.T @ found
        return np.concatenate([total, products.ravel()])

    found = summed(vectors.select(column), count, k + k * k)
    mean = found[:k] / model.n
    return float(np.abs(found[k:].reshape(k, k) / model.n - np.outer(mean, mean) - np.eye(k)).max())


def whiten(df: DataFrame, column: str, components: int = 32, keep: list[str] | None = None) -> tuple[DataFrame, Whitening | None, float]:
    """Whiten the vectors of whole numbers in ``column``, fitted on all of them.

    Returns the rows as a struct ``row`` (columns ``keep``, all by default) with
    ``deviation`` (exact squared distance from the mean, times n squared; null
    beyond 64 bits) and ``whitened`` (one number for each component), then the
    fitted model, and how far the result's covariance is from the identity.
    Rows without a vector, and those whose vector has another length than most,
    are left out.  Repeated rows each count.  Without rows, or if all vectors are
    equal, there is no model (None) and ``whitened`` is empty.
    """
    width = commonest_length(df, column)
    used = df.where(F.size(column) == width) if width else df.where(F.lit(False))
    model = fit_whitening(used, column, width, components) if width else None
    error = identity_error(used, column, model) if model else 0.0

    def compute():
        def find(vectors: pa.Array) -> dict:
            if model is None:
                empty = pa.array([[]] * len(vectors), pa.list_(pa.float64()))
                return {"deviation": np.zeros(len(vectors), np.int64), "whitened": empty}
            values = matrix(vectors, width)
            found = model.whitened(values)
            ends = np.arange(len(found) + 1) * found.shape[1]
            return {
                "deviation": model.deviations(values),
                "whitened": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel())),
            }

        return find

    return with_results(used, compute, "deviation long, whitened array<double>", keep, column), model, error
