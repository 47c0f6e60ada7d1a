"""Whitening of embeddings: uncorrelated components of unit variance.

Means and covariances come from sums that tasks form over all vectors.  Entries are
whole numbers (see :func:`fixed_point`), so the sums are exact in any order.  Eigenvectors
begin in single precision, and a few matrix multiplications in extended precision bring them to
the full accuracy of doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries become floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Larger entries count as not finite: their squares would leave the range of exact sums.
LARGEST = float(1 << 31)


def fixed_point(vectors: pa.ListArray, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors and their entries as whole numbers.

    Usable are vectors of ``dims`` entries, none of them null, infinite or not a number.
    """
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    values = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    whole = np.floor(values * SCALE)
    sound = (np.abs(whole) < LARGEST).all(axis=1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[sound], whole[sound].astype(np.int64) + SHIFT


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, to double precision.

    Each round corrects all vectors with matrix products (Ogita and Aishima 2018).  Vectors whose
    eigenvalues are too close for the present error can't be told apart that way, so
    the matrix is solved again within the space that each such cluster spans.
    """
    size = float(np.abs(matrix).max()) or 1.0
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, last = np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(rounds):
        r, s = one - x.T @ x, x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        near = np.sqrt(error)  # across wider gaps, a correction's own error is no larger than this round's
        apart = np.abs(gaps) > near
        change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ change
        order = np.argsort(values)
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(np.diff(values) > near) + 1):
            if len(cluster) > 1:
                own = x[:, cluster]
                inner = own.T @ (a @ own) - values[cluster].mean() * (own.T @ own)
                x[:, cluster] = own @ np.linalg.eigh((inner / (np.abs(inner).max() or 1)).astype(float))[1]
        if error >= last / 2 or error < 1e-18:
            break
        last = error
    values = (np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x))[::-1]
    x = x[:, ::-1] / np.sqrt((x * x).sum(axis=0))[::-1]
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)  # either sign is right; this one is fixed
    return (values * size).astype(float), x.astype(float)


def summed(vectors: DataFrame, dims: int, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all usable vectors of ``term``, which maps a block of them to a small matrix.

    Tasks add up their own blocks.  Their matrices are then added row by row in Spark, and only the total,
    whose size depends on nothing but ``term``, reaches the driver.
    """

    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                found = term(fixed_point(batch["vector"].slice(low, step), dims)[1]).astype(float)
                total = found if total is None else total + found
        if total is not None:
            yield table(dict(enumerate(total)))

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, row in zip(batch["k"].to_pylist(), batch["row"]):
                own = row.values.to_numpy()
                total[k] = total[k] + own if k in total else own
        if total:
            yield table(total)

    step = max(1, (1 << 21) // max(dims, 1))
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array([r.tolist() for r in rows.values()], pa.list_(pa.float64()))], ["k", "row"])
    kind = "k int, row array<double>"
    rows = vectors.select("vector").mapInArrow(own, kind).repartition("k").mapInArrow(added, kind).collect()
    return np.array([r["row"] for r in sorted(rows, key=lambda r: r["k"])])


@dataclass
class Whitening:
    """``n`` vectors with the exact ``sums`` of their entries, and each component's weights, variance and share of all variance."""

    dims: int
    n: int
    sums: np.ndarray
    weights: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, entries: np.ndarray) -> np.ndarray:
        """Whitened components of vectors with whole entries; null (not a number) where a component has no variance."""
        return (entries - self.sums / self.n) @ self.weights


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn a whitening from all usable vectors of the column ``vector``; nothing usable gives none.

    Vectors have the length that most rows have, the longer one on a tie.
    """
    lengths = vectors.where("vector is not null").groupBy(F.size("vector").alias("dims")).count()
    top = lengths.orderBy(F.desc("count"), F.desc("dims")).head()
    if not top or not top["dims"]:
        return None
    dims = top["dims"]
    # Whole numbers below 2**53 are exact as doubles, in any order of addition; sums are kept in two parts.
    parts = summed(vectors, dims, lambda x: np.vstack([(x >> 16).sum(axis=0), (x & 0xFFFF).sum(axis=0), np.full(dims, len(x))]))
    if not len(parts) or not parts[2][0]:
        return None
    n, sums = int(parts[2][0]), (parts[0].astype(np.int64) << 16) + parts[1].astype(np.int64)
    middle = (2 * sums + n) // (2 * n)  # the whole number next to the mean, so that centred entries are whole too
    rest = (sums - n * middle).astype(np.longdouble) / n
    products = summed(vectors, dims, lambda x: (x - middle).astype(float).T @ (x - middle).astype(float))
    covariance = products.astype(np.longdouble) / n - rest[:, None] * rest[None, :]
    values, directions = refined_eigenvectors(covariance)
    total = float(np.trace(covariance))
    values, directions = values[:components], directions[:, :components]
    flat = values <= total * dims * 1e-15
    scales = np.where(flat, np.nan, np.sqrt(np.where(flat, 1, values)))
    return Whitening(dims, n, sums, directions / scales, values, values / total if total else values * 0)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored, and repeated rows count
    and return each time.  Vectors that are null, hold a null or non-finite entry, or differ in length from most
    are left out.  ``deviation`` is the exact sum of (n * entry - sum)**2 over the dimensions, and
    ``identity_error`` how far the whitened table's covariance is from the identity.  A component without
    variance has null whitened values.  Vectors with fewer entries than ``components`` give fewer components.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    schema = "vec_id long, component int, whitened double, high long, middle long, low long"
    how = fit(vectors, components)
    out = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if how is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    count = how.weights.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        y = how.apply(x)
        return y.T @ y

    error = np.abs(summed(vectors, how.dims, moments) / how.n - np.eye(count))
    error = float(np.nanmax(error)) if not np.isnan(error).all() else 0.0

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, (1 << 21) // how.dims)
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                part = batch.slice(low, step)
                places, x = fixed_point(part["vector"], how.dims)
                apart = how.n * x - how.sums
                top, rest = apart >> 26, apart & ((1 << 26) - 1)
                squares = [(top * top).sum(axis=1), (top * rest).sum(axis=1), (rest * rest).sum(axis=1)]
                white = how.apply(x).ravel()
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].take(pa.array(np.repeat(places, count))), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                     pa.array(white, mask=np.isnan(white)), *[pa.array(np.repeat(s, count)) for s in squares]], [c.split()[0] for c in schema.split(", ")])

    whole = lambda c: F.col(c).cast("decimal(20,0)")
    deviation = whole("high") * F.lit(1 << 52).cast("decimal(17,0)") + whole("middle") * F.lit(1 << 27).cast("decimal(10,0)") + whole("low")
    return vectors.mapInArrow(rows, schema).select(
        "vec_id", "component", F.lit(how.n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, how.explained.tolist())), F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"),
    ).select(*out)
