"""Near duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.components import components
from wardcast.session import keep_table

BITS = 64
BLOCK_SHINGLES = 1 << 18


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text: each bit is set if it is in over half of the shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    for begin in range(0, n, BLOCK_SHINGLES):
        block = words[begin : begin + BLOCK_SHINGLES + size - 1]
        hashes = [xxh64_intdigest(x, 42) for x in map(b" ".join, zip(*(block[i:] for i in range(size))))]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z; a shingle's hash
    is XXH64 with seed 42 of its words joined by spaces, and repeated shingles
    count each time.  A text with fewer words is one shingle; null and texts
    without words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(x.as_py(), shingle_words) for x in texts], pa.int64())

    return hashed(F.col(text) if isinstance(text, str) else text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``i`` holds bit ``i`` of all values, eight values to a byte.  Rows in which all values agree are left out."""
    bits = np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(-1, BITS).T
    return np.packbits(bits[(bits != bits[:, :1]).any(axis=1)], axis=1)


def within(planes: np.ndarray, at: int, alive: np.ndarray, radius: int) -> np.ndarray:
    """Which of the ``alive`` values differ from value ``at`` in ``radius`` bits at most, as packed bits.

    Distances to all values are counted at once: counter ``k`` holds bit ``k`` of
    every distance, and a plane of differences is added with bitwise carries.
    The block is given up as soon as every distance exceeds the radius.
    """
    counters = [np.zeros_like(alive) for _ in range(radius.bit_length())]
    near = alive
    for plane in planes:
        carry = ~plane if plane[at >> 3] >> (7 - (at & 7)) & 1 else plane
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        near = near & ~carry  # a distance that overflows its counter
        over, equal = np.zeros_like(alive), ~np.zeros_like(alive)
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal = equal & counters[k]
            else:
                over, equal = over | (equal & counters[k]), equal & ~counters[k]
        near = near & ~over
        if not near.any():
            break
    return near


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all of the distinct ``values`` that chains of near values connect."""
    planes, links = bit_planes(values), []
    alive = np.packbits(np.ones(len(values), np.uint8))
    for seed in range(len(values)):
        reached = [seed] if alive[seed >> 3] >> (7 - (seed & 7)) & 1 else []
        while reached:
            at = reached.pop()
            alive[at >> 3] &= ~np.uint8(1 << (7 - (at & 7)))
            near = within(planes, at, alive, radius)
            alive &= ~near
            found = np.flatnonzero(np.unpackbits(near, count=len(values)))
            links += [(int(values[at]), int(values[i])) for i in found]
            reached += found.tolist()
    return links


def near_fingerprints(fingerprints: DataFrame, radius: int = 2, bands: int = 8) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that differ in at most ``radius`` bits.

    Two such fingerprints agree in all but ``radius`` of the bands, so each is
    compared where it agrees with others in that many whole bands.  With eight
    bands and radius 2 such a bucket has at most 65,536 members, whatever the
    corpus holds.  Returns enough links (``a``, ``b``) to connect every group.
    """
    width = BITS // bands
    masks = [sum(((1 << width) - 1) << width * i for i in kept) for kept in combinations(range(bands), bands - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def linked(buckets: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in spanning_links(np.array(x.as_py(), np.int64), radius)] for x in buckets], kind)

    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))
    buckets = fingerprints.select("fingerprint", F.posexplode(keys).alias("mask", "key")).repartition("mask", "key").groupBy("mask", "key").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    members = buckets.where(F.size("members") > 1).select("members").distinct()
    return members.select(F.explode(linked("members")).alias("link")).select("link.*").distinct()


def _with_components(classes: DataFrame, radius: int) -> DataFrame:
    """``classes``, one row for each ``fingerprint``, with the ``component`` that it is linked to."""
    linked = components(near_fingerprints(classes.select("fingerprint"), radius))
    return classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group.  Texts without words share
    fingerprint 0 and so one group.  Null ids stay in the result and never name a
    group that has another id.
    """
    marked = keep_table(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = _with_components(classes, radius)
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of near duplicates, with all its columns.

    Groups are those of :func:`near_duplicate_groups`.  Rows count, not ids: of
    repeated rows one stays, and a row never goes because another has its id.
    Rows without an id come last in their group.
    """
    # The rows are written with their keys, since a second run could number them differently.
    rows = keep_table(docs.select(F.struct("*").alias("row"), "doc_id", fingerprint("text", shingle_words).alias("fingerprint"), F.monotonically_increasing_id().alias("key")), "numbered")
    classes = rows.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    joined = _with_components(classes, radius)
    first = joined.join(joined.groupBy("component").agg(F.min("first").alias("kept")), "component").select("fingerprint", F.col("kept.key").alias("kept"))
    dropped = rows.select("fingerprint", "key").join(first, "fingerprint").where("key <> kept").select("key")
    return rows.join(dropped, "key", "left_anti").select("row.*")
