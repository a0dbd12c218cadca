"""Embedding whitening: principal components by incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of the vectors
it has seen, and adds each further vector as a centred rank-one update: the new
eigenvalues are the roots of a secular equation, after what the update doesn't
touch is set aside (deflation). The tasks' spectra are combined by adding the
eigenvectors of one to the other in the same way. A last pass over the vectors
projects their covariance on the eigenvectors found and solves the small
problem that is left (Rayleigh-Ritz), which removes what rounding had added up.

An update costs the cube of the number of dimensions, so this suits vectors of
up to a few hundred dimensions. The driver holds one matrix of that size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import sliced, stored

EPSILON = np.finfo(float).eps
#: Steps for a root of the secular equation; it takes about six.
MOST_STEPS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root))``, one above each pole, for positive weights.

    ``poles`` rise. Returns the roots and the matrix ``poles[i] - roots[j]``,
    which is exact even where a root all but meets a pole: each is searched for
    by its distance from the nearer end of its interval.
    """
    many = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    half = (ends - poles) / 2
    from_left = 1 + (weights[:, None] / ((poles[:, None] - poles) - half)).sum(axis=0) >= 0
    if not from_left[-1]:  # no pole ends the last interval, so its own one is the nearest
        from_left[-1], half[-1] = True, 2 * half[-1]
    origin = np.where(from_left, poles, ends)
    to_poles, left, right = poles[:, None] - origin, poles - origin, ends - origin
    below = np.tri(many, dtype=bool).T  # poles up to the root's own one
    low, high = np.where(from_left, 0, -half), np.where(from_left, half, 0)
    root = (low + high) / 2
    for _ in range(MOST_STEPS):
        terms = weights[:, None] / (to_poles - root)
        slopes = terms / (to_poles - root)
        total = 1 + terms.sum(axis=0)
        rounding = 1 + np.abs(terms).sum(axis=0) + np.abs(root) * slopes.sum(axis=0)
        done = np.abs(total) <= 4 * EPSILON * rounding
        if done.all():
            break
        low, high = np.where(total < 0, root, low), np.where(total < 0, high, root)
        # Each side's sum is replaced by a constant and one pole at the interval's end, equal in value and slope.
        slope_left = np.where(below, slopes, 0).sum(axis=0)
        slope_right = slopes.sum(axis=0) - slope_left
        constant = total - slope_left * (left - root) - slope_right * (right - root)
        weight_left, weight_right = slope_left * (left - root) ** 2, slope_right * (right - root) ** 2
        width = right - left
        near = np.where(from_left, weight_left, weight_right) * width
        curve = np.where(from_left, constant, -constant)
        middle = curve * width + weight_left + weight_right
        spread = np.sqrt(np.maximum(middle ** 2 - 4 * curve * near, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            distance = np.where(middle >= 0, 2 * near / (middle + spread), (middle - spread) / (2 * curve))
            distance[-1] = weight_left[-1] / constant[-1]
        new = np.where(from_left, distance, -distance)
        root = np.where(done, root, np.where((new >= low) & (new <= high), new, (low + high) / 2))
    return origin + root, to_poles - root


@dataclass
class Spectrum:
    """Number, sums and scatter of a set of vectors; the scatter by its eigenvalues, rising, and eigenvectors."""

    dimensions: int
    n: int = 0
    sums: np.ndarray = field(init=False)
    values: np.ndarray = field(init=False)
    vectors: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.sums = np.zeros(self.dimensions, np.int64)
        self.values, self.vectors = np.zeros(self.dimensions), np.eye(self.dimensions)

    def update(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself to the scatter."""
        part = vector @ self.vectors
        length = sqrt(part @ part)
        least = 8 * EPSILON * max(self.values[-1], length ** 2)
        for k in np.flatnonzero(np.diff(self.values) <= least):
            # Within equal eigenvalues any basis will do: turn it so that only one vector is touched.
            both = np.hypot(part[k], part[k + 1])
            if both > 0:
                c, s = part[k + 1] / both, part[k] / both
                self.vectors[:, [k, k + 1]] = self.vectors[:, [k, k + 1]] @ np.array([[c, s], [-s, c]])
                part[k], part[k + 1] = 0, both
        moved = np.flatnonzero(np.abs(part) * length > least)
        if not len(moved):
            return
        poles = self.values[moved]
        roots, gaps = secular_roots(poles, part[moved] ** 2)
        # The update for which these roots are exact: its eigenvectors are orthogonal to the last digit.
        apart = poles - poles[:, None]
        np.fill_diagonal(apart, 1)
        exact = np.sqrt(np.abs(np.prod(-gaps / apart, axis=1))) * np.sign(part[moved])
        turn = exact[:, None] / gaps
        self.vectors[:, moved] = self.vectors[:, moved] @ (turn / np.sqrt((turn ** 2).sum(axis=0)))
        self.values[moved] = roots
        if (np.diff(self.values) < 0).any():
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector of whole numbers."""
        if self.n:
            self.update((vector - self.sums / self.n) * sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.sums += vector

    def combine(self, other: Spectrum) -> None:
        """Take in all vectors of another set."""
        if self.n and other.n:
            apart = self.sums / self.n - other.sums / other.n
            self.update(apart * sqrt(self.n * other.n / (self.n + other.n)))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(vector * sqrt(value))
        self.n += other.n
        self.sums += other.sums

    @staticmethod
    def read(row: dict) -> Spectrum:
        found = Spectrum(len(row["sums"]), row["n"])
        found.sums, found.values = np.array(row["sums"]), np.array(row["vals"])
        found.vectors = np.array(row["vectors"]).reshape(found.vectors.shape)
        return found

    def row(self) -> dict:
        return {"n": self.n, "sums": self.sums.tolist(), "vals": self.values.tolist(), "vectors": self.vectors.ravel().tolist()}


@dataclass
class Whitening:
    """What whitens vectors of whole numbers: centre them, project them on ``components``, divide by ``deviations``."""

    n: int
    sums: np.ndarray
    #: One column per component, by falling variance.
    components: np.ndarray
    deviations: np.ndarray
    #: Share of the whole variance that each component explains.
    explained: np.ndarray
    #: Largest entry of the whitened vectors' covariance minus the identity.
    error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components / self.deviations


def whole_vectors(table: DataFrame, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, x``: every vector in whole numbers, ``floor(scale * entry)``.

    Rows whose vector is null or empty, or holds a null, NaN or infinite entry,
    are left out.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    usable = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("v") > 0)
    return rows.where(usable).select("id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _combined(rows: DataFrame, merge: Callable[[list[dict]], dict], tasks: int) -> dict | None:
    """Merge the rows of all tasks (``part`` and others) in two steps, so that no task reads them all."""
    schema = rows.schema

    def run(table: pa.Table) -> pa.Table:
        merged = merge(table.to_pylist())
        return pa.Table.from_pylist([merged | {"part": 0}], schema=table.schema)

    groups = rows.groupBy((F.col("part") % ceil(sqrt(tasks))).alias("group")).applyInArrow(run, schema)
    found = groups.groupBy("part").applyInArrow(run, schema).first()
    return found and found.asDict()


def _scatter(vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray], size: int, tasks: int) -> np.ndarray:
    """Covariance of the projected vectors, centred before they are multiplied."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for batch in sliced(batches, 10_000):
            found = project(_matrix(batch.column(0)))
            total, n = total + found.T @ found, n + len(found)
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "n": n, "total": total.ravel().tolist()}])

    def merge(rows: list[dict]) -> dict:
        return {"n": sum(r["n"] for r in rows), "total": np.sum([r["total"] for r in rows], axis=0).tolist()}

    found = _combined(vectors.mapInArrow(run, "part long, n long, total array<double>"), merge, tasks)
    return np.array(found["total"]).reshape(size, size) / found["n"]


def fitted(vectors: DataFrame, most_components: int = 4) -> Whitening | None:
    """The principal components of the distinct vectors ``x``, each counted once; null without any.

    All must have the same length. There are fewer components than asked for
    where the vectors vary in fewer directions.
    """
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = stored(vectors.select("x").distinct(), "whitening")

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for vector in _matrix(batch.column(0)) if batch.num_rows else ():
                found = found or Spectrum(len(vector))
                found.add(vector)
        if found:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId()} | found.row()])

    def merge(rows: list[dict]) -> dict:
        first, *others = map(Spectrum.read, rows)
        for other in others:
            first.combine(other)
        return first.row()

    # An update takes far longer than moving its vector, so even a small table is dealt out to all tasks.
    rows = distinct.repartition(tasks).mapInArrow(
        spectra, "part long, n long, sums array<long>, vals array<double>, vectors array<double>")
    found = _combined(rows, merge, tasks)
    if found is None:
        return None
    whole = Spectrum.read(found)
    mean, basis = whole.sums / whole.n, whole.vectors
    projected = _scatter(distinct, lambda x: (x - mean) @ basis, whole.dimensions, tasks)
    variances, turn = np.linalg.eigh(projected)
    trace = np.trace(projected)
    best = [k for k in np.argsort(-variances) if variances[k] > whole.dimensions * EPSILON * trace][:most_components]
    whitening = Whitening(whole.n, whole.sums, basis @ turn[:, best], np.sqrt(variances[best]), variances[best] / trace)
    if best:
        covariance = _scatter(distinct, whitening.apply, len(best), tasks)
        whitening.error = float(np.abs(covariance - np.eye(len(best))).max())
    return whitening


def whitened(table: DataFrame, most_components: int = 4, scale: int = 256, id_column: str = "vec_id",
             vector_column: str = "embedding") -> DataFrame:
    """Whiten every vector by the principal components of the distinct ones.

    Returns for each usable row (see ``whole_vectors``) and component
    ``id, component, n, deviation, whitened, explained, identity_error``:
    components count from 1, ``n`` is the number of distinct vectors, and
    ``deviation`` the exact squared distance from the mean times ``n ** 2``,
    null where that is beyond a long. Repeated rows and ids repeat; an empty
    table gives no rows, and so do vectors that are all equal.
    """
    rows = whole_vectors(table, scale, id_column, vector_column)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = fitted(rows, most_components)
    if fit is None:
        return table.sparkSession.createDataFrame([], schema)
    many = fit.components.shape[1]

    def deviations(vectors: np.ndarray) -> list[int | None]:
        largest = fit.n * int(np.abs(vectors).max()) + int(np.abs(fit.sums).max())
        if largest ** 2 * vectors.shape[1] < 2 ** 63:
            return ((fit.n * vectors - fit.sums) ** 2).sum(axis=1).tolist()
        exact = ((fit.n * vectors.astype(object) - fit.sums.astype(object)) ** 2).sum(axis=1)
        return [d if d < 2 ** 63 else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 10_000):
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(vectors)), many)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(vectors))),
                 pa.array(np.full(len(each), fit.n)), pa.array(deviations(vectors), pa.int64()).take(pa.array(each)),
                 pa.array(fit.apply(vectors).ravel()), pa.array(np.tile(fit.explained, len(vectors))),
                 pa.array(np.full(len(each), fit.error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
