"""Hard negatives for contrastive training: rows of another label that an anchor resembles, but less than its positives.

Candidates lie in small Parquet files along a Hilbert curve, so each holds vectors
that are close to each other.  The least and greatest value of every dimension in a
file bound the inner products that it can give, and files are only read for anchors
that these bounds don't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.warc import file_system
from wardcast.llm.whitening import equally_long
from wardcast.session import keep_table, scratch_folder

CURVE_BITS = 4
BLOCK_ROWS = 4096
ANCHOR_ROWS = 128


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of ``cells`` (whole numbers below ``2 ** bits``) on the Hilbert curve, as sortable bytes.

    Cells are unfolded from the largest cubes to the smallest: within each cube the
    axes are exchanged or mirrored as the curve runs there.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(len(x)):
            mirrored = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(mirrored, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for bit in range(1, bits):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    planes = [x >> bit & 1 for bit in reversed(range(bits))]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


def along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` with the place of their ``vector`` on a Hilbert curve through the range of all vectors, as ``place``."""
    edges = rows.select(F.explode("vector").alias("x")).agg(F.min("x"), F.max("x")).first()
    low, width = edges[0] or 0, max(1, (edges[1] or 0) - (edges[0] or 0) + 1)

    @F.arrow_udf("binary")
    def place(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.binary())
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
        return pa.array(hilbert_keys(((matrix - low) / width * (1 << CURVE_BITS)).astype(np.int64), CURVE_BITS), pa.binary())

    return rows.withColumn("place", place("vector"))


def first_of_each(group: np.ndarray, score: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best entries of each group: higher scores, then smaller ids first."""
    order = np.lexsort((row, -score, group))
    starts = np.concatenate([[True], np.diff(group[order]) != 0]) if len(order) else np.zeros(0, bool)
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    return order[rank < count]


class Blocks:
    """The candidate files, read when they are needed."""

    def __init__(self, zones: str, dimensions: int):
        system, at = file_system(zones)
        table = pq.read_table(at, filesystem=system)
        self.paths = table.column("path").to_pylist()
        self.low, self.high = (np.array(table.column(c).to_pylist(), np.float64).reshape(-1, dimensions) for c in ("low", "high"))

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each vector with any row of each block."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        system, at = file_system(self.paths[block])
        with system.open_input_file(at) as source:
            table = pq.read_table(source, columns=["id", "label", "vector"]).combine_chunks()
        return table.column("id").to_numpy(), table.column("label").to_numpy(), table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(np.float64)

    def search(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, owner: np.ndarray, least: np.ndarray, most: np.ndarray, same: bool, count: int) -> tuple[np.ndarray, ...]:
        """The ``count`` best rows in each window: its number, their scores and ids.

        Window ``w`` belongs to the anchor ``owner[w]`` and takes scores from
        ``least[w]`` to ``most[w]``, of rows with the anchor's label or, if not
        ``same``, of those with another one.  Blocks come by falling upper bound.  One
        is read only for the windows that it may still change.
        """
        lower, upper = self.bounds(vectors)
        window, score, row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        worst = least.copy()  # scores below can't enter a window any more
        for block in np.argsort(-upper.max(axis=0, initial=-np.inf)):
            open_ = np.flatnonzero((upper[owner, block] >= worst) & (lower[owner, block] <= most))
            if not len(open_):
                continue
            row_id, label, matrix = self.read(block)
            anchors, place = np.unique(owner[open_], return_inverse=True)
            products = vectors[anchors] @ matrix.T
            eligible = ((labels[anchors, None] == label) == same) & (ids[anchors, None] != row_id)
            products[~eligible] = np.nan
            for w, at in zip(open_, place):
                found = np.flatnonzero((products[at] >= worst[w]) & (products[at] <= most[w]))
                if len(found) > count:  # keep ties of the last place
                    found = found[products[at, found] >= np.partition(products[at, found], -count)[-count]]
                window, score, row = np.append(window, np.full(len(found), w)), np.append(score, products[at, found]), np.append(row, row_id[found])
            kept = first_of_each(window, score, row, count)
            window, score, row = window[kept], score[kept], row[kept]
            full = np.bincount(window, minlength=len(owner)) >= count
            last = np.full(len(owner), np.inf)
            np.minimum.at(last, window, score)
            worst = np.where(full, last, least)
        return window, score, row


def mine(table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """The best ``negatives`` of each anchor and positive.

    Both tables have ``id``, ``label`` and ``vector`` (whole numbers); rows with a null in
    any of them take no part, nor do vectors of another length than most.  The similarity of two rows is their
    inner product.  An anchor's positives are the ``positives`` rows of its label
    that are most similar to it, except itself.  A negative has another label and
    between ``window[0]`` and ``window[1]`` percent of the positive's similarity.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Of equally similar rows the smaller id
    comes first.  Pairs without a negative have no row.  Repeated rows count each;
    other columns are ignored.  Scores must stay below 2^53.

    Every anchor is held against every block that its bounds don't rule out, a
    group of anchors and one block at a time in each task.
    """
    spark = table.sparkSession
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    columns = [F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), "vector"]
    candidates, size = equally_long(table.select(columns).dropna(), "vector")
    wanted = keep_table(along_curve(anchors.select(columns).dropna().where(F.size("vector") == size)), "anchors")
    folder = scratch_folder(spark, "blocks")
    curve = keep_table(along_curve(candidates), "curve")
    # The id parts equal vectors, which may be a third of all rows.
    curve.repartitionByRange("place", "id").sortWithinPartitions("place", "id").write.option("maxRecordsPerFile", BLOCK_ROWS).parquet(folder)
    entries = spark.read.schema(curve.schema).parquet(folder).select(F.col("_metadata.file_path").alias("path"), F.posexplode("vector"))
    edges = entries.groupBy("path", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).groupBy("path").agg(F.sort_array(F.collect_list(F.struct("pos", "low", "high"))).alias("edges"))
    zones = scratch_folder(spark, "zones")
    edges.select("path", "edges.low", "edges.high").write.parquet(zones)

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = None
        for batch in batches:
            for begin in range(0, len(batch), ANCHOR_ROWS):
                part = batch.slice(begin, ANCHOR_ROWS)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = part.column("vector").flatten().to_numpy().reshape(len(part), -1).astype(np.float64)
                blocks = blocks or Blocks(zones, vectors.shape[1])
                everything = np.full(len(part), np.inf)
                owner, positive_score, positive = blocks.search(vectors, ids, labels, np.arange(len(part)), -everything, everything, True, positives)
                least, most = np.ceil(positive_score * window[0] / 100), np.floor(positive_score * window[1] / 100)
                pair, score, negative = blocks.search(vectors, ids, labels, owner, least, most, False, negatives)
                order = np.lexsort((negative, -score, pair))
                pair, score, negative = pair[order], score[order], negative[order]
                rank = np.arange(len(pair)) - np.searchsorted(pair, pair) + 1
                yield pa.RecordBatch.from_arrays([pa.array(ids[owner[pair]]), pa.array(positive[pair]), pa.array(rank, pa.int32()), pa.array(negative), pa.array(positive_score[pair].astype(np.int64)), pa.array(score.astype(np.int64))], schema.replace(" bigint", "").replace(" int", "").split(", "))

    # Neighbours on the curve need much the same blocks.  The number of tasks is given, as their work isn't seen in the bytes.
    return wanted.repartitionByRange(wanted.count() // ANCHOR_ROWS + 1, "place", "id").drop("place").mapInArrow(mined, schema)
