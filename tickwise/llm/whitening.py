"""Whitening of embedding vectors by a Cholesky factor and rotations of its columns.

The covariance of the distinct vectors is gathered in passes that add up small
sums. Its Cholesky factor, with the largest remaining variance as the next pivot,
is then rotated column by column until all columns are at right angles. Their
squared lengths are the covariance's eigenvalues and their directions its
eigenvectors, found to full precision because the factor is never multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.vectors import whole_vectors
from tickwise.session import materialize

SWEEPS = 60  # far more than the rotations ever need


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(factor, order)`` with ``matrix[order][:, order] = factor @ factor.T``.

    ``factor`` is lower triangular and has as many columns as the matrix has rank.
    """
    left, size = matrix.astype(np.float64).copy(), len(matrix)
    order, factor = np.arange(size), np.zeros((size, size))
    smallest = size * np.finfo(float).eps * max(left.diagonal().max(initial=0.0), 0.0)
    for k in range(size):
        pivot = k + int(left.diagonal()[k:].argmax())
        if left[pivot, pivot] <= smallest:
            return factor[:, :k], order
        for rows in (order, factor, left, left.T):
            rows[[k, pivot]] = rows[[pivot, k]]
        factor[k:, k] = left[k:, k] / np.sqrt(left[k, k])
        left[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def rotated_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that leaves its columns at right angles (one-sided Jacobi).

    A sweep meets every pair of columns once; the disjoint pairs of one step turn together.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    count = len(columns)
    for _ in range(SWEEPS):
        ring, turned = np.arange(count), False
        for _ in range(count - 1):
            one, two = ring[:count // 2], ring[count // 2:][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            skew = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            turned |= bool(skew.any())
            slope = (bb - aa) / np.where(skew, 2 * ab, 1)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            tangent = np.where(skew, tangent, 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[one] = cosine[:, None] * a - sine[:, None] * b
            columns[two] = sine[:, None] * a + cosine[:, None] * b
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if not turned:
            break
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues in falling order and their unit eigenvectors as rows, the largest entry positive."""
    factor, order = pivoted_cholesky(covariance)
    columns = np.empty_like(factor)
    columns[order] = factor
    columns = rotated_columns(columns).T
    lengths = np.sqrt((columns * columns).sum(1))
    best = np.argsort(-lengths, kind="stable")[:factor.shape[1]]
    units = columns[best] / lengths[best][:, None]
    signs = np.sign(units[np.arange(len(units)), np.abs(units).argmax(1)]) if len(units) else np.ones(0)
    return lengths[best] ** 2, units * signs[:, None]


@dataclass
class Whitening:
    """A fitted whitening: for the fit list its size and sums, and the kept components."""

    width: int
    scale: int
    count: int
    sums: list[int]
    values: np.ndarray
    units: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean; its whole part is taken off exactly."""
        whole, rest = zip(*(divmod(s, self.count) for s in self.sums))
        return (x - np.array(whole, np.int64)) - np.array(rest) / self.count

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.units.T / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per vector the sum over dimensions of ``(count * x - sum)^2``, exact."""
        sums = self.sums
        largest = self.count * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
        exact = np.int64 if largest**2 * self.width < 2**63 else object
        apart = x.astype(exact) * self.count - np.array(sums, exact)
        return (apart * apart).sum(axis=1).tolist()


def distinct_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """Each different usable vector once, as bytes: its numbers in the narrowest type that holds them all."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = whole_vectors(batch.column(0), width, scale)
            bits = np.maximum(x, ~x).max(axis=1, initial=0)
            packed: set[bytes] = set()
            for kind, low, high in (("<i1", 0, 2**7), ("<i2", 2**7, 2**15), ("<i4", 2**15, 2**31)):
                packed.update(map(bytes, x[(bits >= low) & (bits < high)].astype(kind)))
            yield pa.RecordBatch.from_pydict({"x": pa.array(list(packed), pa.binary())})

    return vectors.mapInArrow(run, "x binary").distinct()


def _added_up(packed: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all packed vectors of ``measure(vectors)``, an array of numbers of type ``kind``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = batch.column("x").to_pylist()
            for size in {len(r) for r in rows}:
                x = np.frombuffer(b"".join(r for r in rows if len(r) == size), f"<i{size // width}")
                part = measure(x.reshape(-1, width).astype(np.int64))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "part": total})

    sums = packed.mapInArrow(run, f"place int, part {kind}").groupBy("place").agg(
        F.sum(F.col("part").cast("decimal(19,0)") if kind == "long" else "part").alias("total"))
    return [r.total for r in sums.orderBy("place").collect()]


def fit_whitening(vectors: DataFrame, components: int, scale: int) -> Whitening | None:
    """Fit on the distinct vectors of a one-column table; None if none is usable or all are equal."""
    widths = vectors.groupBy(F.size(vectors.columns[0]).alias("width")).count().where("width > 0")
    widest = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if widest is None:
        return None
    width = widest.width
    packed = materialize(distinct_vectors(vectors, width, scale), "distinct_vectors")
    totals = _added_up(packed, width, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not totals:
        return None
    *sums, count = map(int, totals)
    none = np.empty(0)
    fitted = Whitening(width, scale, count, sums, none, none, none)
    scatter = _added_up(packed, width, lambda x: (fitted.centred(x).T @ fitted.centred(x)).ravel(), "double")
    covariance = np.array(scatter).reshape(width, width) / count
    values, units = principal_components(covariance)
    if not len(values):
        return None
    fitted.values, fitted.units = values[:components], units[:components]
    fitted.explained = fitted.values / np.trace(covariance)
    white = np.array(_added_up(packed, width, lambda x: (fitted.apply(x).T @ fitted.apply(x)).ravel(), "double"))
    fitted.identity_error = float(np.abs(white / count - np.eye(len(fitted.values)).ravel()).max())
    return fitted


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: int = 256, key: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """Every vector's whitened coordinates along the first ``components`` principal components.

    Components of vectors are ``floor(scale * value)``. The mean and covariance
    are those of the distinct vectors. Returns one row per vector and component:
    ``<key>, component`` (from 1), ``n`` (distinct vectors), ``deviation`` (the sum
    over dimensions of ``(n * x - sum)^2``, exact), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the
    measured covariance of the whitened vectors is from the identity).

    Left out are null vectors, those with a null, non-finite or huge component
    (see :func:`tickwise.llm.vectors.whole_vectors`), and those whose length isn't
    the most frequent one. Repeated rows and null keys are kept. Vectors that vary
    in fewer dimensions give fewer components; equal ones and an empty table none.
    """
    fitted = fit_whitening(vectors.select(vector), components, scale)
    schema = (f"`{key}` long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(fitted.values)
        for batch in batches:
            places, x = whole_vectors(batch.column("vector"), fitted.width, fitted.scale)
            each = np.repeat(np.arange(len(places)), kept)
            deviations = pa.array(fitted.deviations(x), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_pydict({
                key: batch.column("key").take(pa.array(places[each])),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(places)),
                "n": np.full(len(each), fitted.count), "deviation": deviations.take(pa.array(each)),
                "whitened": fitted.apply(x).ravel(), "explained": np.tile(fitted.explained, len(places)),
                "identity_error": np.full(len(each), fitted.identity_error)})

    return vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).mapInArrow(run, schema)
