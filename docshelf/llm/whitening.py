"""Whitening of embeddings by an incremental eigendecomposition.

Every partition keeps the spectrum of the vectors it has seen and updates it vector by vector: a centred rank-one change
of a diagonal matrix, whose eigenvalues are the roots of a secular equation.  Spectra of partitions are combined by the
same updates.  One more pass over the vectors (Rayleigh-Ritz) brings the result to full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.llm.storage import stored

COMPONENTS = 8
#: Vectors become whole numbers, so that sums are exact: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Larger entries count as infinite, since their whole numbers would overflow.
LARGEST = 2.0**40
#: Partial results that one task combines.
MERGED_AT_ONCE = 8
EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(d) + z z'`` for ascending, distinct ``d`` and nonzero ``z``, and ``d[j] - root[i]``.

    Root i lies between d[i] and d[i + 1].  It is sought as a distance from the nearer of the two, so that the
    differences keep their relative precision.  Each step solves a model with these two poles, matched to the equation's
    value and slopes; a step that leaves the known interval is replaced by halving it.
    """
    k, weight = len(d), z * z
    ends = np.append(d[1:], d[-1] + weight.sum())
    middle = (d + ends) / 2
    left = 1 + (weight / (d - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    origin = np.where(left, d, ends)
    poles = d - origin[:, None]
    below, above = d - origin, ends - origin
    low = np.where(left, 0.0, middle - origin)
    high = np.where(left, np.where(np.arange(k) < k - 1, middle - origin, above), 0.0)
    lower = np.tri(k)
    root = (low + high) / 2
    for _ in range(100):
        terms = 1 / (poles - root[:, None])
        slopes = terms * terms
        value, slope = 1 + terms @ weight, slopes @ weight
        rounding = 8 * EPS * (value - 2 * ((terms * lower) @ weight) + np.abs(root) * slope)
        found = np.abs(value) <= rounding
        if found.all():
            break
        first_slope = (slopes * lower) @ weight
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        p, q = below - root, above - root
        a, b, c = (p + q) * value - p * q * slope, p * q * value, value - p * first_slope - q * (slope - first_slope)
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = root + np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
        step = np.where((step > low) & (step < high), step, (low + high) / 2)
        root = np.where(found, root, step)
    return origin + root, poles - root[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of ``vectors diag(values) vectors' + v v'``; ``values`` ascend, columns are orthonormal.

    Deflation: eigenvectors that ``v`` has no part in stay as they are, and of two equal eigenvalues one does, after a
    rotation in their plane.
    """
    z = vectors.T @ v
    rest = v - vectors @ z
    more = vectors.T @ rest
    z, rest = z + more, rest - vectors @ more
    length, new = np.linalg.norm(v), np.linalg.norm(rest)
    if vectors.shape[1] < len(v) and new > 64 * EPS * length:
        values, vectors, z = np.append(0.0, values), np.column_stack([rest / new, vectors]), np.append(new, z)
    least = 8 * EPS * max(values[-1] if len(values) else 0.0, length * length)
    used = np.abs(z) * length > least
    active = np.flatnonzero(used)
    if (np.diff(values[active]) <= least).any():
        vectors = vectors.copy()
        for i, j in zip(active[:-1], active[1:]):
            if values[j] - values[i] <= least:
                norm = np.hypot(z[i], z[j])
                cos, sin = z[j] / norm, z[i] / norm
                vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[cos, sin], [-sin, cos]])
                z[i], z[j], used[i] = 0.0, norm, False
        active = np.flatnonzero(used)
    if not len(active):
        return values, vectors
    d = values[active]
    roots, gaps = secular_roots(d, z[active])
    apart = np.abs(d[:, None] - d)
    np.fill_diagonal(apart, 1)
    exact = np.sqrt(np.prod(np.abs(gaps) / apart, axis=0))  # the z whose eigenvalues are exactly these roots
    turn = np.copysign(exact, z[active]) / gaps
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    if len(active) == len(values):
        return roots, vectors @ turn.T
    values, rotated = values.copy(), vectors.copy()
    values[active], rotated[:, active] = roots, vectors[:, active] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], rotated[:, order]


class Spectrum:
    """Number, sums and scatter matrix (as eigenvalues and eigenvectors) of a set of vectors."""

    def __init__(self, size: int):
        self.n, self.sums = 0, np.zeros(size, dtype=np.int64)
        self.values, self.vectors = np.zeros(0), np.zeros((size, 0))

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Take in ``n`` vectors with these sums, of which only the common mean matters."""
        if self.n:
            apart = sums / n - self.sums / self.n
            if apart.any():
                scale = np.sqrt(self.n / (self.n + n) * n)
                self.values, self.vectors = rank_one_update(self.values, self.vectors, scale * apart)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, vectors: np.ndarray) -> None:
        """Add whole-number vectors; equal ones are one update."""
        for x, times in zip(*np.unique(vectors, axis=0, return_counts=True)):
            self._shift(int(times), x * times)

    def merge(self, other: Spectrum) -> Spectrum:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(value) * vector)
        self._shift(other.n, other.sums)
        return self


def reduced(rows: DataFrame, start: Callable, merge: Callable):
    """Make one state of each partition of ``rows(id, x)`` with ``start(arrays)``; combine them with ``merge(a, b)``.

    States are combined a few at a time on the executors, so the driver gets one whatever the number of partitions.
    """
    schema = "part long, state binary"

    def row(part: int, state) -> pa.Table:
        return pa.table({"part": pa.array([part], pa.int64()), "state": pa.array([cloudpickle.dumps(state)], pa.binary())})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (matrix(batch) for batch in batches if batch.num_rows)
        state = start(arrays)
        if state is not None:
            yield from row(TaskContext.get().partitionId(), state).to_batches()

    def together(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        state = cloudpickle.loads(table["state"][0].as_py())
        for other in table["state"][1:]:
            state = merge(state, cloudpickle.loads(other.as_py()))
        return row(table["part"][0].as_py() // MERGED_AT_ONCE, state)

    states = stored(rows.mapInArrow(first, schema), "whitening")
    while states.count() > 1:
        states = stored(states.groupBy(F.expr(f"part DIV {MERGED_AT_ONCE}")).applyInArrow(together, schema), "whitening")
    found = states.first()
    return cloudpickle.loads(found.state) if found else None


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def covariance(rows: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance (divisor ``n``) of the rows' coordinates in ``basis``, centred before multiplying."""

    def products(arrays: Iterable[np.ndarray]) -> np.ndarray | None:
        total = None
        for x in arrays:
            y = (x - mean) @ basis
            total = y.T @ y if total is None else total + y.T @ y
        return total

    return reduced(rows, products, lambda a, b: a + b) / n


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, x`` for the rows with a usable vector, its entries as whole numbers."""
    v = vectors[vector_col].cast("array<double>")
    rows = vectors.select(vectors[id_col].alias("id"), v.alias("v")).filter("size(v) > 0").filter(
        F.forall("v", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))
    return rows.select("id", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Return ``vec_id, component, n, deviation, whitened, explained, identity_error`` per vector and component.

    Components are the unit eigenvectors of the covariance of all usable vectors as whole numbers, numbered from 1 by
    falling eigenvalue; their largest entry is positive.  ``whitened`` is the centred vector's coordinate, divided by the
    component's standard deviation.  ``explained`` is the component's share of the variance.  ``deviation`` is the exact
    squared distance from the mean, times the squared number ``n`` of vectors.  ``identity_error`` tells how far the
    covariance of ``whitened`` is from the identity.

    Rows whose vector is null, empty, or holds null, infinite or NaN entries are left out, and so are vectors of another
    length than the commonest (the longer, if two are).  Components without variance are left out: a table of equal
    vectors, like an empty one, gives an empty result.  Null and repeated ids are passed through.
    """
    rows = whole_numbers(vectors, id_col, vector_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes["size"]
    rows = rows.filter(F.size("x") == size)

    def spectrum(arrays: Iterable[np.ndarray]) -> Spectrum | None:
        found = Spectrum(size)
        for x in arrays:
            found.add(x)
        return found if found.n else None

    total = reduced(rows, spectrum, Spectrum.merge)
    n, sums = total.n, total.sums
    mean = sums / n
    if not len(total.values):
        return vectors.sparkSession.createDataFrame([], schema)
    basis = np.linalg.qr(total.vectors[:, ::-1])[0]
    refined = covariance(rows, mean, basis, n)
    values, turn = np.linalg.eigh(refined)
    best = [i for i in range(len(values))[::-1][:components] if values[i] > size * EPS * values[-1]]
    values, axes = values[best], basis @ turn[:, best]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(best))])
    scaled, explained = axes / np.sqrt(values), values / np.trace(refined)
    error = float(np.abs(covariance(rows, mean, scaled, n) - np.eye(len(best))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(best)
        for batch in batches:
            x = matrix(batch) if batch.num_rows else np.zeros((0, size), dtype=np.int64)
            apart = (n * x - sums).astype(object)  # Python's integers don't overflow
            deviation = [Decimal(int(d)) for d in (apart * apart).sum(axis=1)]
            repeat = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(repeat)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(repeat), n)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(repeat)),
                 pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(repeat), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's first eight whitened coordinates; a deviation beyond the range of longs is null."""
    found = whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
