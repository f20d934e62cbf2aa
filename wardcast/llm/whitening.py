"""Whiten embeddings: turn vectors so that their components are uncorrelated and have variance 1."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 4096
SWEEPS = 60  # a few are enough, since each squares the remaining angles


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``order`` and lower triangular ``factor`` with ``scatter[order][:, order] = factor @ factor.T``.

    The largest variance that is left comes first.  The factor has fewer columns
    than rows if the remaining variances are only rounding errors.
    """
    rest, order = np.array(scatter, np.float64), np.arange(len(scatter))
    factor = np.zeros_like(rest)
    least = len(rest) * np.finfo(np.float64).eps * rest.diagonal().max(initial=0)
    for k in range(len(rest)):
        pivot = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[pivot, pivot] <= least:
            return order, factor[:, :k]
        for table in (order, rest, rest.T, factor):
            table[[k, pivot]] = table[[pivot, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k:, k:] -= np.outer(factor[k:, k], factor[k:, k])
    return order, factor


def rotated_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns turned pairwise (one-sided Jacobi) until all are at right angles."""
    columns = np.array(factor.T)  # a row each
    rounding = len(factor) * np.finfo(np.float64).eps
    for _ in range(SWEEPS):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b, both = columns[i] @ columns[i], columns[j] @ columns[j], columns[i] @ columns[j]
                if abs(both) <= rounding * np.sqrt(a * b):
                    continue
                turned = True
                zeta = (b - a) / (2 * both)
                tangent = (1 if zeta >= 0 else -1) / (abs(zeta) + np.hypot(1, zeta))
                cosine = 1 / np.hypot(1, tangent)
                columns[[i, j]] = cosine * np.stack([columns[i] - tangent * columns[j], tangent * columns[i] + columns[j]])
        if not turned:
            break
    return columns.T


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: per-dimension ``sums``, and components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # a column each
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector less the mean, in whole numbers."""
        return vectors * self.n - np.array(self.sums, vectors.dtype)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centred(vectors) / self.n).astype(np.float64) @ (self.components / np.sqrt(self.variances))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _scatter(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of the outer products of each row's ``values`` with itself.  A task sends one row per matrix row."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = values(_matrix(batch.column(0)))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"row": np.arange(size), "part": total.tolist()}, pa.schema([("row", pa.int32()), ("part", pa.list_(pa.float64()))]))

    parts = vectors.mapInArrow(summed, "row int, part array<double>")
    sums = parts.select("row", F.posexplode("part")).groupBy("row", "pos").agg(F.sum("col").alias("value"))
    out = np.zeros((size, size))
    for row, pos, value in sums.collect():
        out[row, pos] = value
    return out


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from ``vectors``, a single column of equally long arrays of whole numbers.  None if no direction varies.

    The sums are exact, so vectors are centred without a rounding error before they
    are multiplied.  What comes to the driver grows with the square of the
    dimensions, not with the number of vectors.
    """
    name = vectors.columns[0]
    sums = [int(s) for _, s in sorted(vectors.select(F.posexplode(name)).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect())]
    if not sums:
        return None
    size = len(sums)
    found = Whitening(vectors.count(), sums, np.eye(size), np.ones(size), 0.0)
    covariance = _scatter(vectors, lambda x: found.centred(x) / found.n, size) / found.n
    order, factor = pivoted_cholesky(covariance)
    if not factor.shape[1]:
        return None
    turned = rotated_columns(factor)[np.argsort(order)]
    norms = np.linalg.norm(turned, axis=0)
    chosen = np.argsort(-norms, kind="stable")[:components]
    return Whitening(found.n, sums, turned[:, chosen] / norms[chosen], norms[chosen] ** 2, float(covariance.trace()))


def fixed_point(vector: str, scale: int, offset: int = 0) -> Column:
    """The entries of an array column as whole numbers: ``floor(scale * entry) + offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint") + F.lit(offset).cast("bigint"))


def complete(vector: str) -> Column:
    """Whether an array column is there, with entries that are all finite numbers."""
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def equally_long(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose array has the most common length (of equally common ones, the greatest), and that length."""
    common = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    return rows.where(F.size(vector) == size), size


def whiten(table: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """Each vector's whitened components, one row for each.

    ``vector`` is a column of whole-number arrays (:func:`fixed_point`); rows without
    one are left out, and so are those whose length isn't the most common (of
    equally common ones, the longest).  Returns ``key``, ``component`` (from 1, by
    falling variance), ``n`` (vectors learned from), ``deviation`` (the vector's
    squared distance to the mean, times ``n`` squared; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of the whitened
    vectors, computed from these, and the identity).

    Directions without variance have no component, so equal vectors and an empty
    table give no rows.  Repeated rows count each.  Other columns are ignored.
    """
    rows, _ = equally_long(table.select(F.col(key), F.col(vector).alias("vector")).where("vector is not null"), "vector")
    model = fit(rows.select("vector"), components)
    schema = f"{table.select(key).schema[0].simpleString().replace(':', ' ', 1)}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    kept = len(model.variances)
    error = float(np.abs(_scatter(rows.select("vector"), model.whitened, kept) / model.n - np.eye(kept)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(begin, BATCH_ROWS)
                vectors = _matrix(part.column("vector"))
                centred = model.centred(vectors)
                exact = np.abs(centred.astype(np.float64)).max(initial=0) ** 2 * vectors.shape[1] < 2**63
                squares = (centred if exact else centred.astype(object)) ** 2
                deviation = [d if d < 2**63 else None for d in squares.sum(axis=1).tolist()]
                n = len(part)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(np.repeat(np.arange(n), kept))), pa.array(np.tile(np.arange(1, kept + 1), n), pa.int32()), pa.array(np.full(n * kept, model.n)),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(n), kept))), pa.array(model.whitened(vectors).ravel()),
                    pa.array(np.tile(model.variances / model.total_variance, n)), pa.array(np.full(n * kept, error)),
                ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema)
