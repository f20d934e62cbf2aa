"""A quality classifier over document statistics: random Fourier features, ridge regression, isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("words", "word_length", "distinct_words", "distinct_pairs", "repeated_next", "distinct_lines", "upper", "digits", "stops", "marks", "shouts", "bars", "beyond_ascii")
UPPER, DIGITS, STOPS, MARKS = (np.frombuffer(x, np.uint8) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"#$%&*<>@\\^_`{}~[]=+/"))
SUM_TASKS = 16
# Calibration scores a row with weights that the other parts of the rows gave.
FOLDS = 4


def statistics_of(text: str | None) -> list[float]:
    """Shares and lengths that describe a whole text; all zero for null and for no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, raw = len(words), text.encode()
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [x for x in text.split("\n") if x]
    part = lambda codes: bytes_[codes].sum() / len(raw)
    pairs = list(zip(words, words[1:]))
    return [
        float(np.log1p(n)), len(text) / n, len(set(words)) / n ** 0.8, len(set(pairs)) / max(1, len(pairs)), sum(a == b for a, b in pairs) / n, len(set(lines)) / max(1, len(lines)),
        *(float(np.sqrt(x)) for x in (part(UPPER), part(DIGITS), part(STOPS), part(MARKS), part(np.array([ord("!")])), part(np.array([ord("|")])), bytes_[128:].sum() / len(raw))),
    ]


def text_statistics(text: str | Column) -> Column:
    @F.arrow_udf("array<double>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics_of(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return described(F.col(text) if isinstance(text, str) else text)


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # ridge scores and, for each, the calibrated one
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.shifts)
        return np.hstack([waves * np.sqrt(2 / len(self.shifts)), np.ones((len(statistics), 1))])

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        if not len(self.raw):
            return np.ones(len(statistics))
        return np.interp(self.ridge(statistics), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, wa, na), (b, wb, nb) = pools[-2:]
            pools[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(labelled: DataFrame, n_features: int = 256, width: float = 3.0, penalty: float = 1e-2, bins: int = 512, seed: int = 7) -> QualityModel:
    """Learn from ``statistics`` and ``label`` (0 or 1) of every given row.

    Each task sums its part of the normal equations, ``SUM_TASKS`` more tasks add
    these up, and the driver adds their matrices, whatever the number of rows.
    The sums are kept apart for ``FOLDS`` parts of the rows, so that calibration can
    score each part with weights learned without it; rows with equal statistics
    are in one part.  If the others have one label only, all rows' weights are
    used.  Calibration pools label shares over ``bins`` ranges of that score.  Null
    labels are left out; without any label every text scores 1.
    """
    k, rng = len(STATISTICS), np.random.default_rng(seed)
    known = labelled.where("label is not null").select("statistics", F.col("label").cast("double").alias("label"), F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).cast("int").alias("fold"))
    row = known.agg(F.count("*"), *(f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(k))).first()
    empty = QualityModel(*(np.zeros(0) for _ in range(7)))
    if not row[0]:
        return empty
    model = empty._replace(mean=np.array(row[1 : k + 1]), scale=np.maximum(np.array(row[k + 1 :]), 1e-6), directions=rng.normal(0, 1 / width, (k, n_features)), shifts=rng.uniform(0, 2 * np.pi, n_features))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, n_features + 1, n_features + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column("statistics")))
            both, fold = np.hstack([x, batch.column("label").to_numpy(zero_copy_only=False)[:, None]]), batch.column("fold").to_numpy()
            for i in range(FOLDS):
                total[i] += x[fold == i].T @ both[fold == i]
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FOLDS * (n_features + 1) * (n_features + 2))
        for batch in batches:
            for part in batch.column("sums"):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    added = known.mapInArrow(sums, "sums binary").repartition(SUM_TASKS).mapInArrow(add, "sums binary")
    parts = sum(np.frombuffer(r.sums).reshape(FOLDS, n_features + 1, -1) for r in added.toLocalIterator())

    def solve(total: np.ndarray) -> np.ndarray:
        ridge = penalty * total[-1, -2] / n_features * np.eye(n_features + 1)  # that entry is the number of rows
        ridge[-1, -1] = 0
        return np.linalg.lstsq(total[:, :-1] + ridge, total[:, -1], rcond=None)[0]

    model = model._replace(weights=solve(parts.sum(axis=0)))

    def tells_apart(total: np.ndarray) -> bool:
        """Whether these rows have both labels; the last row holds their number and the sum of labels."""
        return 0 < total[-1, -1] < total[-1, -2]

    rest = [parts.sum(axis=0) - part for part in parts]
    without = np.array([solve(total) if tells_apart(total) else model.weights for total in rest])

    @F.arrow_udf("double")
    def raw_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array((model.features(_matrix(statistics)) * without[fold.to_numpy()]).sum(axis=1))

    place = F.least(F.lit(bins), F.greatest(F.lit(0), F.floor((F.col("raw") + 0.5) * bins / 2)))
    binned = known.select("label", raw_score("statistics", "fold").alias("raw")).groupBy(place.alias("bin")).agg(F.avg("raw"), F.avg("label"), F.count("*")).orderBy("bin")
    raw, share, n = np.array([r[1:] for r in binned.toLocalIterator()]).T
    return model._replace(raw=raw, calibrated=isotonic(share, n))


def quality_score(statistics: str | Column, model: QualityModel) -> Column:
    """Probability, from 0 to 1, that a text with these statistics has label 1."""

    @F.arrow_udf("double")
    def scored(values: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(values)) if len(values) else [], pa.float64())

    return scored(F.col(statistics) if isinstance(statistics, str) else statistics)
