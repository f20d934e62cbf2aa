"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Permitted sequence lengths, and the cost of a training step on one sequence of each:
# its length, plus a part that grows with the square of the length, as attention does.
SEQUENCE_COSTS = {n: n * (1 + n / 131072) for n in (4096, 8192, 16384, 32768)}


def best_fit(lengths: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray]:
    """Put items, given longest first, into bins of the permitted sizes; returns each item's bin, and the bins' sizes.

    An item goes to the fullest open bin that has room.  If none has, the size
    that costs least is opened, where room that later items can fill counts as
    used.  At the end each bin shrinks to the smallest size that holds its contents.
    """
    sizes = sorted(costs)
    rate = min(costs[s] / s for s in sizes)
    bins, used, opened = np.zeros(len(lengths), np.int64), [], []
    rooms: list[int] = []  # sorted; by_room has the open bins of each
    by_room: dict[int, list[int]] = {}
    to_come, room_left = int(lengths.sum()), 0
    for i, length in enumerate(lengths.tolist()):
        to_come -= length
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            room_left -= length
        else:
            spare = max(0, to_come - room_left)
            room = min((s for s in sizes if s >= length), key=lambda s: (costs[s] - rate * min(s - length, spare), s))
            chosen = len(used)
            used.append(0)
            opened.append(room)
            room_left += room - length
        bins[i] = chosen
        used[chosen] += length
        if room > length:
            if room - length not in by_room:
                insort(rooms, room - length)
            by_room.setdefault(room - length, []).append(chosen)
    return bins, np.array([sizes[bisect_left(sizes, u)] for u in used], np.int64)


def pack(docs: DataFrame, length: Column | None = None, costs: Mapping[int, float] = SEQUENCE_COSTS, group_rows: int = 1 << 18,
         tokens: Column | None = None, encode: Callable[[pa.Array], pa.ListArray] | None = None, group_tokens: int = 1 << 21) -> DataFrame:
    """Assign every document to sequences; returns one row for each piece of a document.

    Give either ``length``, a document's number of tokens, or ``tokens``, the
    array of them.  With ``encode``, ``tokens`` is a column of texts instead, which that
    function turns into arrays where they are packed.  A document longer than the longest sequence is cut into pieces
    of that length and a rest.  Each task packs the documents it reads,
    ``group_rows`` at a time, so nothing is shuffled and sequences never depend on
    another task.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (its first token) and
    ``length``, then ``sequence`` (an id), ``capacity`` (the sequence's length) and
    ``offset`` in it.  Documents of null or no length take up one piece of length 0, so that each input
    row is found again.  Other columns are ignored; repeated rows are packed each.

    With ``tokens`` there is one more column of that name, with those of the piece,
    and a group also ends at ``group_tokens``.
    """
    longest, with_tokens = max(costs), tokens is not None
    doc_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", doc_type), *(T.StructField(n, T.LongType()) for n in ("piece", "start", "length")), T.StructField("sequence", T.StringType()), *(T.StructField(n, T.LongType()) for n in ("capacity", "offset"))])
    if with_tokens:
        schema.add("tokens", T.ArrayType(T.IntegerType()))

    def packed(table: pa.Table, group: str) -> pa.RecordBatch:
        if with_tokens:
            lists = pa.concat_arrays(table.column("tokens").chunks)
            places, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            total = np.diff(places).astype(np.int64)
        else:
            total = table.column("length").to_numpy()
        pieces = np.maximum(1, -(-total // longest))
        row = np.repeat(np.arange(len(total)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(longest, total[row] - piece * longest)
        order = np.argsort(-size, kind="stable")
        bins, capacity = best_fit(size[order], costs)
        by_bin = np.argsort(bins, kind="stable")
        order, bins = order[by_bin], bins[by_bin]
        row, piece, size = row[order], piece[order], size[order]
        ends = np.cumsum(size)
        before = ends - size
        first = np.searchsorted(bins, bins, side="left")
        columns = [table.column("doc_id").combine_chunks().take(pa.array(row)), piece, piece * longest, size, [f"{group}-{b}" for b in bins], capacity[bins], before - before[first]]
        columns = [pa.array(c) for c in columns]
        if with_tokens:
            begin = places[row] + piece * longest
            cut = np.concatenate([values[x:y] for x, y in zip(begin.tolist(), (begin + size).tolist())])
            columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), cut))
        return pa.RecordBatch.from_arrays(columns, schema.names)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, held, rows, held_tokens, number = TaskContext.get().partitionId(), [], 0, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            if encode is not None:
                batch = pa.RecordBatch.from_arrays([batch.column("doc_id"), encode(batch.column("tokens"))], ["doc_id", "tokens"])
            held.append(batch)
            rows += len(batch)
            held_tokens += len(batch.column("tokens").flatten()) if with_tokens else 0
            if rows >= group_rows or held_tokens >= group_tokens:
                yield packed(pa.Table.from_batches(held), f"{task}-{number}")
                held, rows, held_tokens, number = [], 0, 0, number + 1
        if rows:
            yield packed(pa.Table.from_batches(held), f"{task}-{number}")

    if encode is not None:
        measured = tokens.alias("tokens")
    elif with_tokens:
        measured = F.coalesce(tokens, F.array().cast("array<int>")).alias("tokens")
    else:
        measured = F.greatest(F.lit(0), F.coalesce(length, F.lit(0))).cast("bigint").alias("length")
    return docs.select("doc_id", measured).mapInArrow(groups, schema)
