"""Whitening of embeddings: uncorrelated coordinates of unit variance.

The principal directions come from an eigendecomposition that grows vector by
vector. Each partition keeps the spectrum of what it has seen and corrects it for a
new, centred vector: a change of rank one, whose new eigenvalues are the roots of a
secular equation. Coordinates that the change leaves alone are set aside first
(deflation). A block of vectors is beforehand reduced to as many rows as it has
columns, with the same covariance. Spectra are merged in the same way, one direction
after the other, until one is left. One more pass over all vectors then expresses
their covariance in the directions found and corrects those to double precision
(Rayleigh-Ritz).

Vectors are arrays of whole numbers, so that sums, and with them the mean, are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import stable

FAN = 32  # spectra that one task merges
EPS = np.finfo(float).eps
PART = "node long, length int, n long, total array<long>, eigenvalues array<double>, matrix array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - x)) for rising poles and positive weights.

    Each root is given as the pole next to it and its distance from there, so that
    differences from poles keep all their digits.
    """
    last = len(poles) - 1
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    half = (ends - poles) / 2
    right = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1) < 0
    right[last] = False  # nothing lies beyond the last pole
    origin = np.where(right, ends, poles)
    low, high = np.where(right, -half, 0), np.where(right, 0, half)
    high[last] = ends[last] - poles[last]
    offsets = poles - origin[:, None]
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 + (weights / (offsets - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return origin, (low + high) / 2


@dataclass
class Spectrum:
    """Number, sum and scatter matrix of vectors, the matrix by its rising eigenvalues and their vectors."""

    n: int
    total: list[int]
    values: np.ndarray = field(default=None)
    basis: np.ndarray = field(default=None)

    def __post_init__(self) -> None:
        if self.values is None:
            self.values, self.basis = np.zeros(len(self.total)), np.eye(len(self.total))

    def change(self, step: np.ndarray) -> None:
        """Add the outer product of a vector with itself to the matrix."""
        z = self.basis.T @ step
        size = max(self.values[-1], z @ z)
        if size == 0:
            return
        # Of directions with equal eigenvalues, turn one towards the change; the others then don't see it.
        for i in np.flatnonzero(np.diff(self.values) <= 8 * EPS * size):
            length = np.hypot(z[i], z[i + 1])
            if length:
                c, s = z[i + 1] / length, z[i] / length
                self.basis[:, [i, i + 1]] = self.basis[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, length
        seen = np.flatnonzero(np.abs(z) * np.abs(z).max() > 8 * EPS * size)
        if not len(seen):
            return
        poles, z = self.values[seen], z[seen]
        origin, offset = secular_roots(poles, z * z)
        apart = (poles[:, None] - origin) - offset  # pole i minus root j
        # Weights for which these roots are exact keep the new directions at right angles.
        gaps = poles[:, None] - poles
        np.fill_diagonal(gaps, -1)
        z = np.copysign(np.sqrt(np.abs((apart / gaps).prod(axis=1))), z)
        turn = z[:, None] / apart
        self.basis[:, seen] = self.basis[:, seen] @ (turn / np.linalg.norm(turn, axis=0))
        self.values[seen] = origin + offset
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]

    def add(self, n: int, total: list[int], steps: np.ndarray) -> None:
        """Take in ``n`` more vectors; the outer products of ``steps`` add up to their scatter matrix."""
        if self.n:
            between = np.array([(a * n - b * self.n) / (self.n * n) for a, b in zip(self.total, total)])
            self.change(between * (self.n * n / (self.n + n)) ** 0.5)
        for step in steps:
            self.change(step)
        self.n, self.total = self.n + n, [a + b for a, b in zip(self.total, total)]

    def add_rows(self, rows: np.ndarray) -> None:
        """Take in a block of vectors of whole numbers."""
        near = (rows - rows[0]).astype(float)
        reduced = np.linalg.qr(near - near.mean(axis=0), mode="r")
        self.add(len(rows), [int(s) for s in rows.sum(axis=0)], reduced)


def _matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The vectors of a batch, one matrix for each length that occurs."""
    column = batch.column(0)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        yield column.filter(pa.array(lengths == length)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _row(node: int, length: int, n: int, total: list[int], values: np.ndarray, matrix: np.ndarray) -> dict:
    return {"node": node, "length": length, "n": n, "total": total, "eigenvalues": values.tolist(), "matrix": matrix.ravel().tolist()}


def _schema() -> pa.Schema:
    whole, real = pa.list_(pa.int64()), pa.list_(pa.float64())
    return pa.schema([("node", pa.int64()), ("length", pa.int32()), ("n", pa.int64()), ("total", whole), ("eigenvalues", real), ("matrix", real)])


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of a partition's vectors, one for each length."""
    found: dict[int, Spectrum] = {}
    for batch in batches:
        for rows in _matrices(batch):
            found.setdefault(rows.shape[1], Spectrum(0, [0] * rows.shape[1])).add_rows(rows)
    node = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pylist([_row(node, d, s.n, s.total, s.values, s.basis) for d, s in found.items()], _schema())


def _merge_spectra(rows: list[dict]) -> dict:
    whole = None
    for row in rows:
        d = row["length"]
        part = Spectrum(row["n"], row["total"], np.array(row["eigenvalues"]), np.array(row["matrix"]).reshape(d, d))
        if whole is None:
            whole = part
        else:
            whole.add(part.n, part.total, (part.basis * np.sqrt(np.maximum(part.values, 0))).T)
    return _row(rows[0]["node"] // FAN, d, whole.n, whole.total, whole.values, whole.basis)


def _add_matrices(rows: list[dict]) -> dict:
    return _row(rows[0]["node"] // FAN, rows[0]["length"], 0, [], np.zeros(0), np.sum([row["matrix"] for row in rows], axis=0))


def _merged(parts: DataFrame, merge: Callable[[list[dict]], dict]) -> dict:
    """Merge the parts of all partitions in rounds, a few dozen in a task, until one task's worth is left."""

    def merge_group(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["node"])
        return pa.Table.from_pylist([merge(rows)], _schema())

    while parts.count() > FAN:
        parts = stable(parts.groupBy(F.floor(F.col("node") / FAN)).applyInArrow(merge_group, PART))
    return merge(parts.orderBy("node").collect())


@dataclass
class Whitening:
    """Exact mean of vectors as ``total / n``, and the directions that whiten them, strongest first."""

    n: int
    total: list[int]
    eigenvalues: np.ndarray
    directions: np.ndarray  # one column for each eigenvalue, of unit length
    explained: np.ndarray  # share of the whole variance along each direction
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity

    def apply(self, vector: Column) -> Column:
        """Struct of a vector's ``whitened`` coordinates and its ``deviation``.

        The deviation is the squared distance from the mean times ``n`` squared, a
        whole number; null if it exceeds 64 bits. Vectors of another length get null.
        """
        n, total, scaled = self.n, np.array(self.total, dtype=np.int64), self.directions / np.sqrt(self.eigenvalues)

        @F.pandas_udf("struct<whitened: array<double>, deviation: long>")
        def project(vectors: pd.Series) -> pd.DataFrame:
            fits = np.array([v is not None and len(v) == len(total) for v in vectors], dtype=bool)
            out = pd.DataFrame({"whitened": None, "deviation": pd.array([None] * len(vectors), dtype="Int64")}, index=vectors.index)
            if fits.any():
                apart = n * np.stack(vectors[fits].to_numpy()).astype(np.int64) - total
                known = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
                out.loc[fits, "whitened"] = pd.Series(list(apart / n @ scaled), index=vectors.index[fits])
                out.loc[fits, "deviation"] = pd.array(np.where(known, (apart * apart).sum(axis=1), 0), dtype="Int64")
                out.loc[vectors.index[fits][~known], "deviation"] = pd.NA
            return out

        return project(vector)


def fit_whitening(df: DataFrame, vector: str, components: int) -> Whitening | None:
    """Learn to whiten the vectors of a column (arrays of long without nulls) from all rows.

    Null and empty vectors are left out, and so are vectors whose length is not the most
    common one. Directions along which the vectors do not vary can't be scaled to unit
    variance and are left out, so fewer than ``components`` may be found. None if there
    are no vectors. Repeated vectors count as often as they occur.
    """
    vectors = df.select(F.col(vector).alias("x")).where("size(x) > 0")
    parts = stable(vectors.mapInArrow(_spectra, PART))
    common = parts.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return None
    length = common.length
    found = _merged(parts.where(F.col("length") == length), _merge_spectra)
    n, total = found["n"], found["total"]
    basis = np.linalg.qr(np.array(found["matrix"]).reshape(length, length))[0]

    def covariances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed = np.zeros((length, length))
        for batch in batches:
            for rows in _matrices(batch):
                if rows.shape[1] == length:
                    seen = (n * rows - np.array(total, dtype=np.int64)) / n @ basis
                    summed += seen.T @ seen
        yield pa.RecordBatch.from_pylist([_row(TaskContext.get().partitionId(), length, 0, [], np.zeros(0), summed)], _schema())

    seen = np.array(_merged(stable(vectors.mapInArrow(covariances, PART)), _add_matrices)["matrix"]).reshape(length, length) / n
    values, turn = np.linalg.eigh(seen)
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    varies = values > length * EPS * np.trace(seen)
    values, turn = values[varies], turn[:, varies]
    scaled = turn / np.sqrt(values)
    error = np.abs(scaled.T @ seen @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, total, values, basis @ turn, values / np.trace(seen) if len(values) else values, float(error))
