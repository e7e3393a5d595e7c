"""Whiten vectors: uncorrelated leading components of variance one.

The covariance of all distinct vectors is summed over the cluster; only that
matrix, whose size is set by the vectors' length, reaches the driver. There its
spectrum is sliced: an LDL' factorisation of the covariance less a shift tells
how many eigenvalues lie above the shift. Counting at a few shifts encloses each
leading eigenvalue alone, Rayleigh quotient iteration, which converges
cubically, then finds it with its vector, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import materialize, ship_with_closures

ship_with_closures(__name__)

#: Rows or columns that one step of the factorisation takes.
BLOCK = 64
#: Whole numbers up to this size are exact as doubles.
EXACT = 2.0 ** 52


# ---- spectrum of a symmetric matrix --------------------------------------------

def positive_pivots(a: np.ndarray) -> int:
    """Positive eigenvalues of a small symmetric matrix: the positive pivots of its LDL' factorisation.

    The largest entry is the next pivot: one diagonal entry, or a block of two
    rows around an entry beside the diagonal, which has one positive and one
    negative eigenvalue.
    """
    a, found = a.copy(), 0
    while len(a):
        size = np.abs(a)
        on = int(np.argmax(np.diagonal(size)))
        i, j = np.unravel_index(int(np.argmax(size)), a.shape)
        if size[i, j] == 0:
            return found
        pivot = [on] if size[on, on] >= 0.64 * size[i, j] else [i, j]  # 0.64 bounds the growth of entries
        found += int(a[on, on] > 0) if len(pivot) == 1 else 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return found


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``."""
    a, found = matrix - shift * np.eye(len(matrix)), 0
    while len(a) > BLOCK:
        head, side = a[:BLOCK, :BLOCK], a[BLOCK:, :BLOCK]
        found += positive_pivots(head)
        a = a[BLOCK:, BLOCK:] - side @ np.linalg.solve(head, side.T)
    return found + positive_pivots(a)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out. Of equal
    eigenvalues each has a vector at right angles to the others.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    rounding = 4 * np.finfo(float).eps * max(size, 1) * top
    counted = {top + rounding: 0}  # shifts already tried, and the eigenvalues above them
    values, vectors = [], np.zeros((size, 0))

    def above(shift: float) -> int:
        if shift not in counted:
            counted[shift] = count_above(matrix, shift)
        return counted[shift]

    def without_found(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - vectors @ (vectors.T @ v)
        return v / np.linalg.norm(v)

    def iterate(shift: float) -> tuple[float, np.ndarray, float]:
        """Inverse iteration at a shift, then Rayleigh quotients until the residual stops falling."""
        v, best = without_found(np.random.default_rng(size).normal(size=size)), None
        for step in range(30):
            try:
                v = without_found(np.linalg.solve(matrix - shift * np.eye(size), v))
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                shift += rounding / 4
                continue
            value = float(v @ matrix @ v)
            residual = float(np.linalg.norm(matrix @ v - value * v))
            if best is None or residual < best[2]:
                best = value, v, residual
            elif step > 3 and best[2] <= rounding:
                break
            if step >= 2:
                shift = value
        return best

    for number in range(1, min(most, size) + 1):
        if above(rounding) < number:
            break
        while True:
            low = max(s for s, n in counted.items() if n >= number)
            high = min(s for s, n in counted.items() if n < number)
            alone = counted[low] == number and counted[high] == number - 1
            middle = (low + high) / 2
            if alone or high - low <= 2 * rounding:
                value, v, residual = iterate(middle)
                slack = residual + rounding
                if low - slack <= value <= high + slack and above(value - slack) >= number > above(value + slack):
                    break
                if high - low <= 2 * rounding:
                    raise ArithmeticError(f"eigenvalue {number} near {middle} could not be certified")
            above(middle)
        values.append(value)
        vectors = np.column_stack([vectors, v])
    return np.array(values), vectors


# ---- sums over the cluster -------------------------------------------------------

def add_up(parts: DataFrame, kind: str) -> np.ndarray | None:
    """Sum rows of one binary column ``part``, each an array of ``kind``, in two steps; None without rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch["part"]:
                part = np.frombuffer(part.as_py(), kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    row = parts.repartition(16).mapInArrow(add, "part binary").repartition(1).mapInArrow(add, "part binary").first()
    return None if row is None else np.frombuffer(row["part"], kind)


def whole_vectors(vectors: DataFrame, column: str, length: int, scale: float, offset: int) -> DataFrame:
    """``vec_id`` and ``x``: floor(scale * entry) + offset of each entry, as eight-byte numbers.

    Rows are left out whose vector is null, has another length, or holds an
    entry that is null, not finite, or too large to be exact.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["v"].flatten()
            value = entries.to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
            good = (np.abs(value) * abs(scale) < EXACT).all(axis=1)  # false for null and not finite, too
            x = (np.floor(scale * value[good]) + offset).astype("<i8")
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(good)), pa.array([r.tobytes() for r in x], pa.binary())],
                                             ["vec_id", "x"])

    fitting = vectors.where(F.size(column) == length).select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("v"))
    return fitting.mapInArrow(convert, "vec_id long, x binary")


def rows_of(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, length)


@dataclass
class Whitening:
    """A fitted whitening: ``n`` distinct vectors, their sums, and the components found."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean; its whole part is taken off exactly."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)


def fit_whitening(whole: DataFrame, length: int, components: int = 16) -> Whitening | None:
    """Components of the distinct vectors of ``whole`` (see ``whole_vectors``); None without any."""
    distinct = materialize(whole.select("x").distinct(), "distinct-vectors")

    def sum_over(rows, kind: str) -> np.ndarray | None:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    part = rows(rows_of(batch["x"], length))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["part"])

        return add_up(distinct.mapInArrow(add, "part binary"), kind)

    first = sum_over(lambda x: np.append(x.sum(axis=0), len(x)), "<i8")
    if first is None:
        return None
    fit = Whitening(int(first[-1]), first[:-1], np.zeros(0), np.zeros((length, 0)), np.zeros(0), 0.0)
    products = lambda y: (y.T @ y).ravel()
    covariance = sum_over(lambda x: products(fit.centred(x)), "<f8").reshape(length, length) / fit.n
    fit.values, fit.vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if len(fit.values):
        fit.explained = fit.values / np.trace(covariance)
        k = len(fit.values)
        fit.identity_error = float(np.abs(sum_over(lambda x: products(fit.project(x)), "<f8").reshape(k, k) / fit.n - np.eye(k)).max())
    return fit


def exact_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Sum of (n x - sums)^2 over each row, exact at any size."""
    far = x * n - sums
    if float(np.abs(far).max(initial=0)) ** 2 * far.shape[1] < 2.0 ** 62:
        return (far * far).sum(axis=1).tolist()
    return [sum(v * v for v in row) for row in far.tolist()]


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 16, scale: float = 64.0,
           offset: int = 0) -> DataFrame:
    """Whitened leading components of every vector.

    ``vectors``: ``vec_id`` and ``column``, arrays of numbers. Entries are
    first made whole: floor(``scale`` * entry) + ``offset``, so that sums are
    exact. Means and covariance are those of the distinct vectors, so copies
    have no weight; every row is projected.

    Returns ``vec_id``, ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean times n², exact), ``whitened`` and ``explained`` (an
    array each, one entry for each component by falling eigenvalue) and
    ``identity_error``, the largest difference of the whitened covariance from
    the identity. There are fewer components where the vectors vary in fewer directions.

    Null vectors, those with null, infinite or NaN entries or entries too large
    to be exact, and those of another length than most are left out. Repeated rows and null ids stay, a
    row each. Other columns are ignored.
    """
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    fit = length = None
    if usual is not None:
        length = usual["length"]
        whole = whole_vectors(vectors, column, length, scale, offset)
        fit = fit_whitening(whole, length, components)
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, rows = rows_of(batch["x"], length), batch.num_rows
            found = [Decimal(d) for d in exact_deviations(x, fit.n, fit.sums)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([fit.n] * rows, pa.int64()), pa.array(found, pa.decimal128(38, 0)),
                 pa.array(list(fit.project(x)), pa.list_(pa.float64())), pa.array([fit.explained] * rows, pa.list_(pa.float64())),
                 pa.array([fit.identity_error] * rows, pa.float64())],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, schema)
