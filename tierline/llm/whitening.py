"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of the vectors it has
seen. A further vector adds a matrix of rank one, whose effect on the eigenvalues is found
from the secular equation. The tasks' spectra are combined in the same way, one
eigenvector after another. A last pass over all vectors (Rayleigh-Ritz) takes away the
rounding errors of the many updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.components import stored

EPSILON = np.finfo(float).eps
#: Error of the secular equation that is left; the last pass over the vectors removes its effects.
TOLERANCE = 1e-11
SPECTRUM = "part long, n long, sums array<double>, values array<double>, vectors array<double>"
#: Spectra that one task combines before the result goes to the next level.
FAN_IN = 16
#: Variances below this share of the largest are rounding errors; such directions are no components.
LEAST_VARIANCE = 1e-12


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots x of ``1 + sum(squares / (poles - x)) = 0``, one above each pole.

    ``poles`` ascend and differ, ``squares`` are positive. Also returns the matrix of
    ``poles[j] - x[i]``, in which each root is measured from its nearest pole, so that small
    differences are exact. Every step replaces the sums on either side of a root by a simple
    fraction each; where that leaves the known interval, the interval is halved.
    """
    count = len(poles)
    if count == 1:
        return poles + squares, -squares[:, None]
    upper = np.append(poles[1:], poles[-1] + squares.sum())
    half = (upper - poles) / 2
    middle = 1 + squares @ (1 / (poles[:, None] - (poles + half)))
    right = middle < 0
    right[-1] = False
    origin = np.where(right, upper, poles)
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
    high[-1] = 2 * half[-1]
    if middle[-1] < 0:
        low[-1] = half[-1]
    gaps, at, steps = poles[:, None] - origin, (low + high) / 2, np.arange(count)
    lower_side = np.tri(count).T  # poles at or below each root
    for _ in range(100):
        apart = gaps - at
        inverse = 1 / apart
        value, squared = 1 + squares @ inverse, inverse * inverse
        slope = squares @ squared
        near, far = apart[steps, steps], np.append(apart[steps[1:], steps[:-1]], upper[-1] - origin[-1] - at[-1])
        rough = np.abs(value) > TOLERANCE * (1 + slope * np.minimum(-near, far))
        if not rough.any():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        below = squares @ (squared * lower_side)
        a = (near + far) * value - near * far * slope
        b = near * far * value
        c = value - near * below - far * (slope - below)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            following = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        following = np.where((following > low) & (following < high), following, (low + high) / 2)
        at = np.where(rough, following, at)
    return origin + at, gaps - at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after ``change change'`` is added to the matrix.

    Directions that the change does not touch are set aside first. Among equal eigenvalues
    a reflection leaves only one that it touches.
    """
    z = vectors.T @ change
    total = z @ z
    if total == 0:
        return values, vectors
    limit = 8 * EPSILON * max(abs(values[-1]), total)
    close = np.diff(values) <= limit
    if close.any():
        vectors = vectors.copy()
        edges = np.flatnonzero(np.concatenate(([True], ~close, [True])))
        for first, last in zip(edges, edges[1:]):
            part = z[first:last]
            if last - first > 1 and np.abs(part[:-1]).any():
                mirror = part.copy()
                mirror[-1] += np.copysign(np.linalg.norm(part), part[-1])
                mirror /= np.linalg.norm(mirror)
                vectors[:, first:last] -= 2 * np.outer(vectors[:, first:last] @ mirror, mirror)
                z[first:last] = 0
                z[last - 1] = vectors[:, last - 1] @ change
    touched = np.abs(z) * np.sqrt(total) > limit
    if not touched.any():
        return values, vectors
    poles, weights = values[touched], z[touched]
    roots, apart = secular_roots(poles, weights ** 2)
    # Weights for which the computed roots are exact make the new eigenvectors orthogonal.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.sqrt(np.abs(np.prod(-apart / between, 1))), weights)
    turned = exact[:, None] / apart
    turned /= np.sqrt((turned ** 2).sum(0))
    if touched.all():
        return roots, vectors @ turned
    values, vectors = values.copy(), vectors.copy()
    values[touched], vectors[:, touched] = roots, vectors[:, touched] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sums of some vectors, and the eigenvalues and eigenvectors of their scatter."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector, centred on the mean of those before it."""
        if self.n:
            change = (vector - self.sums / self.n) * np.sqrt(self.n / (self.n + 1))
            self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.sums = self.n + 1, self.sums + vector

    def combine(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        changes = [other.vectors[:, i] * np.sqrt(value) for i, value in enumerate(other.values) if value > 0]
        changes.append((self.sums / self.n - other.sums / other.n) * np.sqrt(self.n * other.n / (self.n + other.n)))
        for change in changes:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    def to_batch(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "n": self.n, "sums": self.sums, "values": self.values,
                                            "vectors": self.vectors.ravel()}], pa.schema(
            [("part", pa.int64()), ("n", pa.int64()), *[(name, pa.list_(pa.float64())) for name in ("sums", "values", "vectors")]]))

    @classmethod
    def from_row(cls, row: dict) -> Spectrum:
        size = len(row["sums"])
        return cls(row["n"], np.array(row["sums"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))


def matrix_of(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors of a list array as rows of a matrix."""
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), size)


def spectrum_of(vectors: DataFrame, size: int) -> Spectrum | None:
    """Spectrum of all rows of the column ``vector``; None if there are none.

    Each task sends one spectrum on; up to sixteen are combined in a task, level by level.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for vector in matrix_of(batch.column("vector"), size):
                spectrum.add(vector)
        if spectrum.n:
            yield spectrum.to_batch(TaskContext.get().partitionId())

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        spectrum = Spectrum.from_row(rows[0])
        for row in rows[1:]:
            spectrum.combine(Spectrum.from_row(row))
        return pa.Table.from_batches([spectrum.to_batch(rows[0]["part"] // FAN_IN)])

    spectra = stored(vectors.select("vector").mapInArrow(gather, SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(merge, SPECTRUM), "spectra")
    row = spectra.first()
    return Spectrum.from_row(row.asDict()) if row else None


def scatter_along(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors projected on the columns of ``basis``."""
    size, count = basis.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            projected = (matrix_of(batch.column("vector"), size) * n - sums) / n @ basis
            total += projected.T @ projected
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(count * count)), "value": pa.array(total.ravel())})

    cells = vectors.select("vector").mapInArrow(gather, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = cells.toArrow()
    total = np.zeros(count * count)
    total[np.asarray(found.column("at"))] = np.asarray(found.column("value"))
    return total.reshape(count, count) / n


@dataclass
class Whitening:
    """What turns vectors into uncorrelated components of variance 1.

    ``components`` has a unit eigenvector of the covariance in each column, ``variances``
    its eigenvalues in falling order. ``explained`` are their shares of the whole variance.
    ``identity_error`` is the largest difference between the covariance of the whitened
    vectors and the identity.
    """
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, size: int, *, most_components: int = 16) -> Whitening:
    """Fit on the column ``vector``: arrays of ``size`` finite numbers, all rows.

    Each row counts as often as it comes. Whole numbers have exact sums up to 2^53.
    Directions without variance are left out, so there may be fewer components than asked
    for, and none for fewer than two different vectors. The covariance divides by the number of rows.
    """
    spectrum = spectrum_of(vectors, size)
    if spectrum is None or spectrum.n < 2 or not spectrum.values[-1] > 0:
        n, sums = (0, np.zeros(size)) if spectrum is None else (spectrum.n, spectrum.sums)
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, sums = spectrum.n, spectrum.sums
    basis = np.linalg.qr(spectrum.vectors)[0]
    variances, turn = np.linalg.eigh(scatter_along(vectors, n, sums, basis))
    chosen = np.flatnonzero(variances > LEAST_VARIANCE * variances[-1])[::-1][:most_components]
    components, kept = basis @ turn[:, chosen], variances[chosen]
    check = scatter_along(vectors, n, sums, components / np.sqrt(kept))
    return Whitening(n, sums, components, kept, kept / variances.sum(), float(np.abs(check - np.eye(len(kept))).max()))


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened components of a vector as an array; null for null."""
    n, sums, scaled = model.n, model.sums, model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        full = np.asarray(vectors.is_valid())
        found = (matrix_of(vectors.drop_null(), len(sums)) * n - sums) / max(n, 1) @ scaled
        edges = np.concatenate(([0], np.cumsum(full * scaled.shape[1])))
        return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(found.ravel()), mask=pa.array(~full))
    return project(vector)
