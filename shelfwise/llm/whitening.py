"""Whitening directions of embeddings from a singular value decomposition.

The centred rows are reduced to one small triangle by QR in blocks, so their
covariance is never formed and small variances keep their digits. Householder
reflections turn the triangle into a bidiagonal matrix, differential quotient
differences (dqds) give its singular values, and twisted factorisations the
vectors that belong to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import stored
from shelfwise.llm.textbytes import binary_column, record
from shelfwise.llm.top_vectors import whole_vectors

SCALE, SHIFT = 64, 1_000_000
BLOCK_ROWS, STACKED = 4096, 16
EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Diagonal, superdiagonal and the reflections from the right (first column, unit vector) that give them."""
    a, turns = r.astype(np.float64).copy(), []

    def mirror(x: np.ndarray) -> np.ndarray | None:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else None

    n = len(a)
    for k in range(n):
        if (v := mirror(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n and (v := mirror(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            turns.append((k + 1, v))
    return np.diag(a).copy(), np.diag(a, 1).copy(), turns


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transform of the squares of a bidiagonal matrix; None if the shift exceeds the least eigenvalue."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        if new_q[i] == 0:
            new_e[i], d = 0.0, q[i + 1] - shift
        else:
            ratio = q[i + 1] / new_q[i]
            new_e[i], d = e[i] * ratio, d * ratio - shift
    if d < 0:
        return None
    new_q[-1] = d
    return new_q, new_e


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, each to nearly full relative precision."""
    found, parts = [], [(diagonal.astype(np.float64) ** 2, above.astype(np.float64) ** 2, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= (EPS / 4) ** 2 * (q[:-1] + moved) + np.finfo(float).tiny)
            if len(small):
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            # the lower 2 x 2 corner guesses the least eigenvalue; a guess above it fails and is taken back
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0), e[-1], q[-1]
            least = 2 * q[-2] * c / (s + np.sqrt(max(0.0, s * s - 4 * q[-2] * c))) if (s := a + b + c) else 0.0
            shift = max(0.0, min(least, q.min()) * (1 - 1e-8)) if e[-1] < c or e[-1] < 1e-2 * a else 0.0
            while (moved_on := _step(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * (moved + c) else 0.0
            (q, e), moved = moved_on, moved + shift
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def _twisted(q: np.ndarray, e: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of ``B'B`` at ``value`` for the bidiagonal B with squares ``q``, ``e``, up to the signs of B's entries.

    The shifted matrix is factored from the top and from the bottom; the row where
    the two leave the least remainder is where the vector is largest.
    """
    n, tiny = len(q), EPS * EPS * max(q.max(), e.max(initial=0.0), np.finfo(float).tiny)
    off = np.sqrt(q[:-1] * e)
    main = q + np.append(0.0, e)
    down, up = np.empty(n), np.empty(n)
    s = -value
    for i in range(n):  # differential forms: no subtraction of nearly equal sums
        down[i] = q[i] + s
        down[i] = down[i] if abs(down[i]) > tiny else -tiny
        if i < n - 1:
            s = e[i] * s / down[i] - value
    p = q[-1] - value
    for i in range(n - 1, 0, -1):
        up[i] = e[i - 1] + p
        up[i] = up[i] if abs(up[i]) > tiny else -tiny
        p = p * q[i - 1] / up[i] - value
    up[0] = p
    left = np.append(0.0, off**2 / down[:-1])
    right = np.append(off**2 / up[1:], 0.0)
    twist = int(np.argmin(np.abs(main - value - left - right)))
    z = np.zeros(n)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -off[i] / down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -off[i] / up[i + 1] * z[i]
    return z / np.linalg.norm(z)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Orthonormal right singular vectors, as rows, of a bidiagonal matrix for the largest of its squared singular values.

    Values so close that their vectors are not well separated share a space;
    there the vectors are made orthogonal by inverse iteration.
    """
    q, e = diagonal**2, above**2
    signs = np.cumprod(np.append(1.0, np.where(diagonal[:-1] * above < 0, -1.0, 1.0)))
    tri = np.diag(q + np.append(0.0, e)) + np.diag(np.sqrt(q[:-1] * e), 1) + np.diag(np.sqrt(q[:-1] * e), -1)
    out, start, rng = np.zeros((len(squares), len(q))), 0, np.random.default_rng(3)
    for k, value in enumerate(squares):
        if k and squares[k - 1] - value > 1e-3 * squares[0]:
            start = k
        z = _twisted(q, e, value)
        near = out[start:k]
        left = z - near.T @ (near @ z)
        if np.linalg.norm(left) < 0.5:  # much the same vector as before
            left = rng.normal(size=len(q))
        shifted = tri - (value + 4 * EPS * squares[0]) * np.eye(len(q))
        for _ in range(3 if k > start else 0):
            left -= near.T @ (near @ left)
            left = np.linalg.solve(shifted, left / np.linalg.norm(left))
        left = left / np.linalg.norm(left)
        left -= near.T @ (near @ left)
        out[k] = left / np.linalg.norm(left)
    return out * signs


def principal(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit eigenvectors (rows) of ``R'R`` for its ``most`` largest eigenvalues above rounding error, these values, and their total."""
    if not triangle.size:
        return np.zeros((0, triangle.shape[1])), np.zeros(0), 0.0
    diagonal, above, turns = bidiagonal(triangle)
    squares = squared_singular_values(diagonal, above)
    kept = squares[:most][squares[:most] > (len(squares) * EPS) ** 2 * squares[0]]
    vectors = right_vectors(diagonal, above, kept) if len(kept) else np.zeros((0, len(diagonal)))
    for column, v in reversed(turns):
        vectors[:, column:] -= 2 * np.outer(vectors[:, column:] @ v, v)
    return vectors, kept, float(squares.sum())


@dataclass
class Whitening:
    """What maps a vector to its whitened components."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - mean``, the difference taken in whole numbers."""
        return self.differences(x).astype(np.float64) / self.n

    def differences(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, as 64-bit numbers where they are sure to fit."""
        fits = self.n * max(int(np.abs(x).max(initial=0)), 1) < 1 << 62
        return (x if fits else x.astype(object)) * self.n - np.array(self.sums, np.int64 if fits else object)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)


def _whole(batches, width: int | None = None):
    """Ids and shifted whole-number vectors, in blocks of rows."""
    for batch in batches:
        for a in range(0, batch.num_rows, BLOCK_ROWS):
            ids, x, at = whole_vectors(batch.slice(a, BLOCK_ROWS), SCALE)
            if width is not None and (np.diff(at) != width).any():
                raise ValueError("vectors differ in length")
            yield ids, x + SHIFT, at


def _rows(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.int64) for x in column.to_pylist()])


def fit(vectors: DataFrame, components: int = 16) -> tuple[Whitening, DataFrame]:
    """Learn the whitening of the distinct whole-number vectors of a table, and return these vectors (x, 64-bit numbers) too.

    See :func:`whiten` for what counts as a vector.
    """

    def numbers(batches):
        for _, x, at in _whole(batches):
            yield record(x=binary_column(x, at))

    distinct = stored(vectors.select(vectors.columns[1]).select(F.lit(0).alias("none"), F.col(vectors.columns[1]).cast("array<double>")).mapInArrow(numbers, "x binary").distinct(), "distinct-vectors")

    def add_up(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_ROWS):
                x = _rows(batch.column(0).slice(a, BLOCK_ROWS))
                yield record(place=np.arange(-1, x.shape[1], dtype=np.int32), total=np.append(len(x), x.sum(axis=0)))

    if len(distinct.select(F.length("x")).distinct().limit(2).collect()) > 1:
        raise ValueError("vectors differ in length")
    sums = {x["place"]: int(x["total"]) for x in distinct.mapInArrow(add_up, "place int, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}  # one row for each dimension
    n, width = sums.pop(-1, 0), len(sums)
    model = Whitening(n, [sums[k] for k in range(width)], np.zeros((0, width)), np.zeros(0), 0.0)
    if not n:
        return model, distinct

    def reduce_rows(batches):
        r = np.zeros((0, width))
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_ROWS):
                r = np.linalg.qr(np.concatenate([r, model.centred(_rows(batch.column(0).slice(a, BLOCK_ROWS)))]), mode="r")
        if len(r):
            yield record(r=binary_column(r.reshape(-1), np.array([0, r.size])))

    def reduce_triangles(batches):
        r = np.zeros((0, width))
        for batch in batches:
            for x in batch.column(0).to_pylist():
                r = np.linalg.qr(np.concatenate([r, np.frombuffer(x).reshape(-1, width)]), mode="r")
        if len(r):
            yield record(r=binary_column(r.reshape(-1), np.array([0, r.size])))

    triangles = stored(distinct.mapInArrow(reduce_rows, "r binary"), "triangles")
    while (count := triangles.count()) > STACKED:
        triangles = stored(triangles.repartition(-(-count // STACKED)).mapInArrow(reduce_triangles, "r binary"), "triangles")
    last = np.linalg.qr(np.concatenate([np.frombuffer(x["r"]).reshape(-1, width) for x in triangles.collect()]), mode="r")  # at most STACKED triangles
    triangle = np.zeros((width, width))
    triangle[: len(last)] = last
    model.directions, squares, total = principal(triangle / np.sqrt(n), components)
    model.variances, model.total = squares, total
    return model, distinct


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    k = len(model.variances)

    def products(batches):
        total = np.zeros((k, k))
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_ROWS):
                w = model.apply(_rows(batch.column(0).slice(a, BLOCK_ROWS)))
                total += w.T @ w
        yield record(place=np.arange(k * k, dtype=np.int32), total=total.reshape(-1))

    found = distinct.mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect() if k else []
    covariance = np.zeros(k * k)
    for x in found:
        covariance[x["place"]] = x["total"] / model.n
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened components of every vector: one row for each vector and component.

    ``vectors`` has an id as first and an array of numbers as second column.
    Components become ``floor(64 * c) + 1000000``; each distinct vector of these counts
    once in the fit. Returns vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (sum of the squared entries of ``n * x - sums``; null beyond
    64 bits), whitened, explained (share of all variance) and identity_error.

    Vectors that are null or hold null or non-finite components are left out; so are
    components without variance, of which identical vectors or a single one have nothing else, and thus no
    row. Repeated ids have rows of their own each. Vectors of different lengths are an error.
    """
    id_name, x_name = vectors.columns[:2]
    model, distinct = fit(vectors, components)
    error, k, width = identity_error(model, distinct), len(model.variances), len(model.sums)

    def each(batches):
        for ids, x, _ in _whole(batches, width):
            x = x.reshape(-1, width) if width else np.zeros((len(ids), 0), np.int64)
            d = model.differences(x)
            small = width * int(np.abs(d).max(initial=0)) ** 2 < 1 << 63
            squares = (d if small else d.astype(object)) ** 2
            deviation = [v if v < 1 << 63 else None for v in map(int, squares.sum(axis=1))] if len(d) else []
            deviation = pa.array(deviation, pa.int64())
            row = np.repeat(np.arange(len(ids)), k)
            yield record(
                vec_id=ids.take(pa.array(row)), component=np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids)), n=np.full(len(row), model.n), deviation=deviation.take(pa.array(row)),
                whitened=model.apply(x).reshape(-1), explained=np.tile(model.variances / (model.total or 1.0), len(ids)), identity_error=np.full(len(row), error),
            )

    id_type = vectors.schema[id_name].dataType.simpleString()
    rows = vectors.select(F.col(id_name), F.col(x_name).cast("array<double>"))
    return rows.mapInArrow(each, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
