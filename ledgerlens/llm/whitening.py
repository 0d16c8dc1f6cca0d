"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

Tasks add up the covariance of their vectors; sums of whole numbers come out
exact, in whatever order tasks finish. Its eigenvectors are first found in 32-bit
floats and then corrected by Ogita-Aishima steps, which consist of matrix
products in the widest float type of the machine. Eigenvalues that lie too close
together for such a step are told apart by solving the small problem of their
own directions, shifted by their mean.

A vector that is null, is empty or holds a null, NaN or infinite entry is left
out of the fit. All others must have the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged

COMPONENTS = 32
ADDED_AT_ONCE = 16
STEPS = 30
#: A correction above this share of the distance between two eigenvalues means that they are too close.
CLEAR = 0.1


@dataclass(frozen=True)
class Whitening:
    """``rows`` fitted vectors with their ``sums``; unit ``directions`` (one a row) with their ``variances``."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """Whether a vector can be fitted and whitened."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(sizes), -1)


def _added(parts: DataFrame) -> np.ndarray:
    """The elementwise sum of all lists in a column, added up a few at a time over several steps."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in range(len(batch)):
                values = batch.column(0)[row].values.to_numpy()
                total = values.copy() if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    parts = staged(parts, "parts")
    while (count := parts.count()) > 1:
        parts = staged(parts.repartition(-(-count // ADDED_AT_ONCE)).mapInArrow(add, "total array<double>"), "parts")
    row = parts.first()
    return np.array(row[0] if row else [])


def scatter(vectors: DataFrame, centre: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray | None]:
    """Number of vectors, their sum and the sum of their outer products, all measured from ``centre``.

    ``vectors`` has one column of usable vectors. Without a centre only the
    plain sum is taken. Sums of whole numbers are exact up to 2 to the power 53.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total, products = 0, 0.0, 0.0
        for batch in batches:
            if len(batch):
                values = _matrix(batch.column(0))
                values = values if centre is None else values - centre
                rows, total = rows + len(values), total + values.sum(axis=0)
                products = products if centre is None else products + values.T @ values
        if rows:
            found = np.concatenate(([rows], total, np.ravel(products) if centre is not None else []))
            yield pa.RecordBatch.from_arrays([pa.array([found], pa.list_(pa.float64()))], ["total"])

    found = _added(vectors.mapInArrow(measure, "total array<double>"))
    if not len(found):
        return 0, found, None
    if centre is None:
        return int(found[0]), found[1:], None
    size = len(centre)
    return int(found[0]), found[1 : size + 1], found[size + 1 :].reshape(size, size)


def covariance(rows: int, total: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``rows``) from sums taken near the mean."""
    rest = total.astype(np.longdouble) / rows
    return products.astype(np.longdouble) / rows - np.outer(rest, rest)


def _runs(close: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring places that ``close`` (a symmetric matrix of flags) ties together."""
    first = 0
    while first < len(close):
        last = place = first
        while place <= last:
            tied = np.flatnonzero(close[place])
            last = max(last, int(tied[-1])) if len(tied) else last
            place += 1
        if last > first:
            yield first, last + 1
        first = last + 1


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product in the widest float type, from ordinary double products.

    The leading bits of both factors are so few that the product of these parts
    is exact; the other products are so small that their rounding does not matter.
    """
    bits = (52 - int(np.ceil(np.log2(a.shape[1] + 1)))) // 2

    def parts(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grid = np.exp2(np.ceil(np.log2(np.float64(np.abs(m).max(initial=0)) or 1.0)) - bits)
        high = np.rint(m / grid) * grid
        return high.astype(np.float64), (m - high).astype(np.float64)

    (a_high, a_low), (b_high, b_low) = parts(a), parts(b)
    return (a_high @ b_high).astype(np.longdouble) + (a_high @ b_low + a_low @ (b_high + b_low))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns, to double precision."""
    wide = np.longdouble
    size, scale = len(matrix), np.abs(matrix).max(initial=0) or 1.0
    a = matrix.astype(wide) / wide(scale)
    one, tiny = np.eye(size, dtype=wide), np.finfo(wide).eps * size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(wide)
    step = np.inf
    for _ in range(STEPS):
        skew, inner = one - _product(x.T, x), _product(x.T, _product(a, x))
        skew, inner = (skew + skew.T) / 2, (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        skew, inner = skew[np.ix_(order, order)], inner[np.ix_(order, order)]
        wanted, apart = inner + values * skew, values - values[:, None]
        close = (np.abs(wanted) >= CLEAR * np.abs(apart)) | (np.abs(apart) <= tiny / CLEAR)
        change = np.where(close, skew / 2, wanted / np.where(close, 1, apart))
        x = x + _product(x, change)
        unsolved = close & (np.abs(wanted) > tiny) & ~np.eye(size, dtype=bool)
        for first, last in _runs(unsolved | unsolved.T):
            own = x[:, first:last]
            shifted = _product(own.T, _product(a, own) - values[first:last].mean() * own)
            spread = np.abs(shifted).max() or 1
            x[:, first:last] = _product(own, np.linalg.eigh((shifted / spread).astype(np.float64))[1][:, ::-1].astype(wide))
        step, last_step = np.abs(change).max(initial=0), step
        if not unsolved.any() and (step < np.finfo(np.float64).eps / 8 or step > last_step / 2):
            break  # Rounding alone turns the directions of eigenvalues that nearly agree.
    return (values * wide(scale)).astype(np.float64), x.astype(np.float64)


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of all usable vectors of a column.

    Directions without variance are left out, so fewer than ``components``
    come back from few, short or constant vectors, and none from an empty table.
    """
    vector = F.col(vector_col).cast("array<double>")
    vectors = vectors.where(usable(vector)).select(vector.alias("v"))
    rows, sums, _ = scatter(vectors)
    if not rows:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    measured = covariance(*scatter(vectors, np.rint(sums / rows)))
    values, directions = eigenvectors(measured)
    total = float(np.trace(measured))
    kept = min(components, int((values > len(values) * np.finfo(np.float64).eps * max(total, 0)).sum()))
    return Whitening(rows, sums, directions[:, :kept].T, values[:kept], total)


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """Add ``out_col``, the components of each vector, strongest first; null for an unusable vector.

    All rows and columns stay; a column that already has the name of ``out_col`` is replaced.
    """
    kept = vectors.drop(out_col)
    if not len(model.variances):
        empty = F.when(usable(F.col(vector_col)), F.array().cast("array<double>"))
        return kept.withColumn(out_col, empty)
    near = np.rint(model.sums / model.rows)
    rest = ((model.sums - near * model.rows) / model.rows).astype(np.float64)
    weights = model.directions.T / np.sqrt(model.variances)
    names, hidden = kept.columns, "_usable_vector"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(len(names))
            found = (_matrix(given.drop_null()) - near - rest) @ weights
            ends = np.concatenate(([0], np.cumsum(given.is_valid().to_numpy(zero_copy_only=False)))) * weights.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()),
                                             mask=given.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*names, out_col])

    vector = F.col(vector_col).cast("array<double>")
    given = kept.withColumn(hidden, F.when(usable(vector), vector))
    return given.mapInArrow(project, kept.withColumn(out_col, F.array().cast("array<double>")).schema)


def identity_error(whitened: DataFrame, whitened_col: str = "whitened") -> float:
    """Largest entry by which the covariance of whitened vectors differs from the identity; 0 without components."""
    vectors = whitened.where(F.size(whitened_col) > 0).select(F.col(whitened_col).alias("v"))
    first = vectors.select(F.size("v")).first()
    if first is None:
        return 0.0
    return float(np.abs(covariance(*scatter(vectors, np.zeros(first[0]))) - np.eye(first[0])).max())


def whitening_report(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector of whole numbers and component, with how far the vector lies from the mean.

    ``deviation`` is the squared distance from the mean times the squared number
    of vectors ``n``, which is a whole number (null beyond a long).
    """
    model = fit(vectors, vector_col, components)
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    parts = F.zip_with(F.col(vector_col).cast("array<long>"), sums, lambda x, s: x * F.lit(model.rows) - s)
    deviation = F.aggregate(parts, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = vectors.where(usable(F.col(vector_col))).select(
        id_col, F.col(vector_col).alias("vector"), deviation.alias("deviation"))
    found = staged(whiten(rows, model, "vector").drop("vector"), "whitened")
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    error = identity_error(found)
    return found.select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
