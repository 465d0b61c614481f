"""Whitening of embeddings through singular values of a bidiagonal matrix.

Centred rows are reduced block by block: each task folds its rows into one triangular
factor by QR, factors are folded together the same way, and only the last, as small as the
vectors are long, reaches the driver. The covariance matrix is never formed, so nothing
is lost by squaring. Householder reflections make the factor bidiagonal, the differential
quotient-difference algorithm with shifts (dqds) finds its singular values to high relative
accuracy, and twisted factorisations give the direction of each.

The statistics are those of the distinct vectors. Vectors of different lengths are whitened
apart.

Defined cases: vectors that are null or hold null, NaN or infinite components are left out;
repeated rows stay in the result but count once in the statistics; a component without
variance has no whitened value; a deviation beyond 64 bits is null; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.llm.common import saved
from cardguard.llm.vectors import fixed_point, matrices

SCALE = 256
COMPONENTS = 4
FOLD = 64                 # triangular factors folded into one at once
TINY = 1e-11              # singular values below this share of the largest are rounding errors
EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U' matrix V``, and ``V``, by Householder reflections from both sides."""
    a, n = matrix.astype(float).copy(), matrix.shape[1]
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One transform of the squared bidiagonal ``(q, e)``, and the quantities ``d`` whose signs tell whether the shift was safe."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d[0] = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d[i] + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d[i + 1] = d[i] * ratio - shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix, largest first.

    Each round shifts by a lower bound of the smallest eigenvalue left, the harmonic sum of
    the unshifted transform's ``d``; so no shift goes too far but by rounding, which halves it.
    """
    found, blocks = [], [(diagonal ** 2, above ** 2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= (10 * EPS) ** 2 * (moved + np.minimum(q[:-1] + e, q[1:] + e)))
            if len(small):
                cut = small[-1] + 1
                blocks.append((q[:cut], e[:cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            q, e, d = _dqds(q, e, 0.0)
            shift = 1 / (1 / d).sum() if (d > 0).all() else 0.0
            while shift > EPS * moved * 1e-3:
                new_q, new_e, d = _dqds(q, e, shift)
                if (d >= 0).all():
                    q, e, moved = new_q, new_e, moved + shift
                    break
                shift /= 2
        found.extend(moved + q)
    return np.sqrt(np.maximum(np.sort(found)[::-1], 0))


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Right singular vectors for a singular value, from the most to the least reliable twist.

    ``B'B`` minus the squared value is factorised from the top and from the bottom; where
    the two meet, the smaller the remainder, the better the vector.
    """
    n, square = len(diagonal), value ** 2
    least = EPS * max(float((diagonal ** 2).max()), square, 1e-300) * EPS
    solid = lambda x: x if abs(x) > least else math.copysign(least, x)
    main = diagonal ** 2 + np.concatenate([[0.0], above ** 2])
    side = diagonal[:-1] * above
    top, bottom = np.empty(n), np.empty(n)
    top[0], bottom[-1] = main[0] - square, main[-1] - square
    for i in range(1, n):
        top[i] = main[i] - square - side[i - 1] ** 2 / solid(top[i - 1])
        j = n - 1 - i
        bottom[j] = main[j] - square - side[j] ** 2 / solid(bottom[j + 1])
    for twist in np.argsort(np.abs(top + bottom - (main - square))):
        z = np.zeros(n)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -side[i] * z[i + 1] / solid(top[i])
        for i in range(twist + 1, n):
            z[i] = -side[i - 1] * z[i - 1] / solid(bottom[i])
        size = np.linalg.norm(z)
        if np.isfinite(size):
            yield z / size


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a triangular factor and their right singular vectors, one per column."""
    diagonal, above, right = bidiagonalise(factor)
    values, vectors = singular_values(diagonal, above)[:count], []
    if not values[0]:
        return values, np.eye(len(right))[:, :count]
    for value in values:
        for z in twisted_vectors(diagonal, above, value):
            for _ in range(2):   # values that are nearly equal need their vectors kept apart
                for other in vectors:
                    z = z - (z @ other) * other
                size = np.linalg.norm(z)
                if size < 0.1:
                    break
                z = z / size
            else:
                break
        vectors.append(z / max(np.linalg.norm(z), 1e-300))
    return values, right @ np.array(vectors).T


def _fold(factor: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
    """The triangular factor of all rows so far."""
    return np.linalg.qr(rows if factor is None else np.concatenate([factor, rows]), mode="r")


def _sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and sum of each component, by length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in matrices(batch["vector"]):
                size = x.shape[1]
                yield pa.RecordBatch.from_arrays([pa.array([size] * (size + 1)), pa.array(range(-1, size)),
                                                  pa.array([len(rows), *x.sum(0).tolist()], pa.int64())], ["size", "at", "total"])

    found = vectors.mapInArrow(run, "size long, at long, total long").groupBy("size", "at").agg(F.sum("total").alias("total"))
    table = found.orderBy("size", "at").toPandas()
    return {int(size): (int(t["total"].iat[0]), t["total"].to_numpy()[1:]) for size, t in table.groupby("size")}


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; whole numbers until the division, so that no digits cancel."""
    return (n * x - sums) / n


def triangular_factors(vectors: DataFrame, sums: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """By length, the triangular factor of all centred vectors."""
    schema = "size long, factor binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in matrices(batch["vector"]):
                if size := x.shape[1]:
                    factors[size] = _fold(factors.get(size), centred(x, *sums[size]))
        for size, factor in factors.items():
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([factor.tobytes()], pa.binary())], ["size", "factor"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, raw in zip(batch["size"].to_pylist(), batch["factor"].to_pylist()):
                factors[size] = _fold(factors.get(size), np.frombuffer(raw).reshape(-1, size))
        for size, factor in factors.items():
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([factor.tobytes()], pa.binary())], ["size", "factor"])

    factors = saved(vectors.mapInArrow(run, schema), "factors")
    while (left := factors.count()) > max(FOLD, 2 * len(sums)):
        factors = saved(factors.repartition(math.ceil(left / FOLD)).mapInArrow(merge, schema), "factors")
    out: dict[int, np.ndarray] = {}
    for size, raw in sorted(factors.toPandas().itertuples(index=False), key=lambda r: (r.size, bytes(r.factor))):
        out[size] = _fold(out.get(size), np.frombuffer(raw).reshape(-1, size))
    return out


class Whitening:
    """Means, directions and variances of the distinct vectors among rows ``(id, vector)`` of whole numbers."""

    def __init__(self, rows: DataFrame, components: int = COMPONENTS):
        vectors = saved(rows.select("vector").distinct(), "distinct-vectors")
        self.sums = _sums(vectors)
        self.scales: dict[int, np.ndarray] = {}       # per length: directions over standard deviations, one per column
        self.explained: dict[int, np.ndarray] = {}
        for size, factor in triangular_factors(vectors, self.sums).items():
            values, directions = principal_directions(factor, min(components, size))
            spread, n = float((factor ** 2).sum()), self.sums[size][0]
            solid = values > TINY * max(values[0], 1e-300)
            with np.errstate(divide="ignore", invalid="ignore"):
                self.scales[size] = np.where(solid, directions * math.sqrt(n) / values, np.nan)
            self.explained[size] = np.where(solid, values ** 2 / spread, 0.0) if spread else np.full(len(values), np.nan)
        self.error = self._identity_error(vectors)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of vectors of one length, a component per column."""
        size = x.shape[1]
        return centred(x, *self.sums[size]) @ self.scales[size]

    def _identity_error(self, vectors: DataFrame) -> float:
        """How far the whitened vectors' covariance is from the identity, measured over all of them."""
        project, known = self.project, self.scales.keys()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, x in matrices(batch["vector"]):
                    if x.shape[1] in known:
                        w = project(x)
                        w = np.column_stack([np.ones(len(w)), w])
                        flat = (w.T @ w).ravel()
                        yield pa.RecordBatch.from_arrays([pa.array([x.shape[1]] * len(flat)), pa.array(range(len(flat))), pa.array(flat)],
                                                         ["size", "at", "total"])

        totals = vectors.mapInArrow(run, "size long, at long, total double").groupBy("size", "at").agg(F.sum("total").alias("total"))
        errors = [0.0]
        for _, t in totals.orderBy("size", "at").toPandas().groupby("size"):
            side = math.isqrt(len(t))
            moments = t["total"].to_numpy().reshape(side, side)
            moments = moments / moments[0, 0]
            off = np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(side - 1))
            errors.append(float(np.nanmax(off)) if np.isfinite(off).any() else 0.0)
        return max(errors)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``(id, component, n, deviation, whitened, explained)`` for each row and component."""
        sums, explained, project = self.sums, self.explained, self.project

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, x in matrices(batch["vector"]):
                    if x.shape[1] not in explained or not len(at):
                        continue
                    n, total = sums[x.shape[1]]
                    count = len(explained[x.shape[1]])
                    white = project(x).ravel()
                    each = np.repeat(np.arange(len(at)), count)
                    share = np.tile(explained[x.shape[1]], len(at))
                    yield pa.RecordBatch.from_arrays([
                        batch["id"].take(pa.array(at[each])), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                        pa.array(np.full(len(each), n)), pa.array(deviations(x, n, total), pa.int64()).take(pa.array(each)),
                        pa.array(white, mask=np.isnan(white)), pa.array(share, mask=np.isnan(share))],
                        ["id", "component", "n", "deviation", "whitened", "explained"])

        kind = rows.schema["id"].dataType.simpleString()
        return rows.select("id", "vector").mapInArrow(
            run, f"id {kind}, component int, n long, deviation long, whitened double, explained double")


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distance from the mean, times ``n`` squared: exact, and null beyond 64 bits."""
    rough = ((n * x.astype(float) - sums) ** 2).sum(1)
    if (rough < 2.0 ** 62).all():
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = (sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x)
    return [d if d < 2 ** 63 else None for d in exact]


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every row of the ``embeddings`` table."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    rows = fixed_point(rows, SCALE)
    fitted = Whitening(rows)
    return fitted.transform(rows).select(F.col("id").alias("vec_id"), "component", "n", "deviation", "whitened", "explained",
                                         F.lit(fitted.error).alias("identity_error"))
