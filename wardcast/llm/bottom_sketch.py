"""Near duplicates by the similarity of word shingles, found through bottom-k sketches.

One order ranks all shingles, rare ones first.  A document's sketch holds the first
of its set as pairs of neighbours, so many that two similar documents always have a
pair in common.  Different texts share single shingles ever more often as a table
grows, but hardly ever two that are neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.components import components
from wardcast.session import keep_table

SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 22
KNOWN_WORDS = 1 << 19
# Texts that show which shingles are common, and how many of those the order knows.
ORDER_TEXTS = 1 << 13
ORDER_SHINGLES = 1 << 17
# Members of one component in a list up to which others are compared with each of them.
FEW_MEMBERS = 4
# Ways in which members of equal size are put in order in the lists.
MIXES = 4
# Odd numbers that spread the bits of a product (from the SplitMix64 generator).
SPREAD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class WordHashes(dict):
    """Hash of each word, remembered for words seen lately."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Each value hashed: a one-to-one scramble of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * SPREAD[1]
    values = (values ^ (values >> np.uint64(27))) * SPREAD[2]
    return values ^ (values >> np.uint64(31))


def in_order(values: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring values."""
    runs = np.zeros(len(values) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs * SPREAD[0] + values[i : len(values) - size + 1 + i])
    return runs


def shingle_set(text: str | None, shingle_words: int, known: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are split at ASCII white space after lower-casing A-Z.  A text with fewer
    words than a shingle is one shingle; without words the set is empty.
    """
    raw, begin, hashes = (text or "").encode().lower(), 0, []
    while begin < len(raw):
        cut = SPACE.search(raw, begin + PIECE_BYTES)
        stop = cut.start() if cut else len(raw)
        words = raw[begin:stop].split()
        hashes.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        begin = stop
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return np.unique(in_order(words, min(shingle_words, len(words)))) if len(words) else words


def common_shingles(docs: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that three or more of about ``ORDER_TEXTS`` texts have, sorted, and the number of these texts.

    They only decide which shingles come last in the order.  Groups are the same by
    any order; by this one fewer texts are compared.
    """

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts in batches:
            yield pa.array([shingle_set(x.as_py(), shingle_words, known).view(np.int64) for x in texts], pa.list_(pa.int64()))

    some = docs.select("text").sample(min(1.0, ORDER_TEXTS / max(1, docs.count())), seed=1)
    counts = some.select(F.explode(sets("text")).alias("shingle")).groupBy("shingle").agg(F.count("*").alias("texts"))
    found = counts.where("texts > 2").orderBy(F.desc("texts"), "shingle").limit(ORDER_SHINGLES).toArrow()
    shingles, texts = found["shingle"].to_numpy().view(np.uint64), np.minimum(found["texts"].to_numpy(), ORDER_TEXTS).astype(np.uint16)
    order = np.argsort(shingles)
    return shingles[order], texts[order]


def first_in_order(shingles: np.ndarray, size: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first ``size`` of a sorted set: those not known as common by their hashes, then the others, rarest first."""
    known, texts = common
    if not len(known):
        return shingles[:size]
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    is_common = known[at] == shingles
    rare = shingles[~is_common][:size]
    if len(rare) == size:
        return rare
    rest = shingles[is_common]
    return np.concatenate([rare, rest[np.argsort(texts[at[is_common]], kind="stable")][: size - len(rare)]])


def neighbours(shingles: int, similarity: int) -> tuple[int, int]:
    """How many neighbours in the order make a key, and how many keys of a set with so many ``shingles`` are retained.

    Up to the first two neighbours that both of two similar sets have, each shingle in
    common is followed by one that only one set has.  Of these there are few, so the
    two come within twice the share of a set that a similar one may lack.  At 66
    percent or less there may be no such two, and a key is one shingle.
    """
    width = 2 if similarity > 66 else 1
    return width, shingles * width * (100 - similarity) // 100 + 1


def retained(shingles: np.ndarray, similarity: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The keys of a sorted set, of which two similar sets always share one."""
    width, keys = neighbours(len(shingles), similarity)
    first = first_in_order(shingles, keys + width - 1, common)
    return in_order(first, width) if len(first) >= width else first[:0]


def lists_of(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)) if arrays else pa.array([], pa.int64()))


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of about as many places as the set has shingles, whether an odd number of them fall there.

    A shingle that only one of two sets has changes one place, so sets differ in at
    least as many shingles as places.  The number of 64-bit words is a power of two,
    and half as many come from combining the two halves.
    """
    places = 64 << (len(shingles) * 3 // 256).bit_length()
    odd = np.bincount((shingles & np.uint64(places - 1)).view(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch(text: str, shingle_words: int, similarity: int, common: tuple[np.ndarray, np.ndarray]) -> Column:
    """Size of each text's shingle set, a digest of the set, its parities, and the keys ``retained`` of it."""

    @F.arrow_udf("struct<n: bigint, digest: binary, parity: array<bigint>, retained: array<bigint>>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh128_digest

        known = WordHashes()
        for texts in batches:
            sets = [shingle_set(x.as_py(), shingle_words, known) for x in texts]
            kept = [retained(s, similarity, common).view(np.int64) for s in sets]
            sizes, digests = pa.array([len(s) for s in sets], pa.int64()), pa.array([xxh128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.StructArray.from_arrays([sizes, digests, lists_of([parity(s) for s in sets]), lists_of(kept)], ["n", "digest", "parity", "retained"])

    return sketched(F.col(text))


def may_be_similar(x: str, y: str, similarity: int) -> Column:
    """False if the sets of two members of a list, ``x`` and ``y``, differ too much in size to be similar."""
    return 100 * F.least(F.col(f"{x}.n"), F.col(f"{y}.n")) >= similarity * F.greatest(F.col(f"{x}.n"), F.col(f"{y}.n"))


def pairs_of(members: DataFrame) -> DataFrame:
    """Each pair of classes once, from the columns ``x`` and ``y``, as ``a`` < ``b``."""
    return members.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()


def inverted_lists(classes: DataFrame, similarity: int = 0) -> DataFrame:
    """The classes that retain a ``key``, for every key that two or more retain.

    ``x`` is the member: its ``class`` and the size ``n`` of its set.  ``before`` is
    the one before it by size, ``leader`` the smallest.  Members whose size is too far
    from all others to be similar are left out.
    """
    # Only these short rows are shuffled; what the windows need is derived after that.
    entries = classes.select("class", "n", F.explode("retained").alias("key")).repartition("key")
    # Equal sizes are mixed in a few ways, so that a member has several neighbours, but not another one in every list.
    by_size = Window.partitionBy("key").orderBy("n", "mix")
    sizes = entries.withColumn("mix", F.xxhash64(F.pmod("key", F.lit(MIXES)), "class")).withColumns({"smaller": F.lag("n").over(by_size), "larger": F.lead("n").over(by_size)})
    near = sizes.where((100 * F.col("smaller") >= similarity * F.col("n")) | (100 * F.col("n") >= similarity * F.col("larger")))
    members = near.select("key", "n", "mix", F.struct("class", "n").alias("x"))
    return members.select("key", "x", F.lag("x").over(by_size).alias("before"), F.first("x").over(by_size).alias("leader"))


def first_candidates(lists: DataFrame, similarity: int) -> DataFrame:
    """Each member of a list with the one before it and with the leader."""
    met = lists.where("before is not null").select("x", F.explode(F.array("before", "leader")).alias("y"))
    return pairs_of(met.where(may_be_similar("x", "y", similarity)))


def mixed_lists(lists: DataFrame, known: DataFrame) -> DataFrame:
    """Members of the lists that have more than one component, with their own and the ``largest`` of the list.

    ``known`` has the ``component`` of each ``class`` with a link.  ``members`` counts
    those of the largest component.
    """
    placed = lists.select("key", "x", F.col("x.class").alias("class")).join(known, "class", "left").select("key", "x", F.coalesce("component", "class").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("members"))
    mixed = sizes.groupBy("key").agg(F.max(F.struct("members", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    return placed.join(mixed, "key").select("key", "x", "component", F.col("largest.component").alias("largest"), F.col("largest.members").alias("members"))


def candidate_links(lists: DataFrame, known: DataFrame, similarity: int) -> DataFrame:
    """All pairs that share a list, may be similar and aren't ``known`` to be connected.

    In most lists all members are of one component.  In the others those outside the
    largest component are paired with all members of other components.
    """
    members = keep_table(mixed_lists(lists, known).select("key", "x", "component", (F.col("component") != F.col("largest")).alias("outside")), "mixed")
    others = members.select("key", F.col("x").alias("y"), F.col("component").alias("other"), F.col("outside").alias("both"))
    met = members.where("outside").join(others, "key").where("component <> other and (not both or x.class < y.class)")
    return pairs_of(met.where(may_be_similar("x", "y", similarity)))


def around_hubs(mixed: DataFrame, known: DataFrame, links: DataFrame) -> DataFrame:
    """The members of ``mixed`` lists, each once for every ``hub``: the class with most ``links`` in a list's largest component."""
    ends = links.select(F.explode(F.array("a", "b")).alias("class")).groupBy("class").agg(F.count("*").alias("links"))
    hubs = known.join(ends, "class").groupBy("component").agg(F.max(F.struct("links", "class")).alias("most")).select(F.col("component").alias("largest"), F.col("most.class").alias("hub"))
    members = mixed.select("largest", F.col("x.class").alias("class"), "component").distinct()
    return members.join(hubs, "largest", "left").select(F.coalesce("hub", "largest").alias("hub"), "class", "component", (F.col("component") != F.col("largest")).alias("outside"))


def differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` with the shingles that only the member or only its hub has (``differing``), and the sizes of both sets."""
    both = members.join(sets.toDF("class", "own"), "class").join(sets.toDF("hub", "in_hub"), "hub")
    differing = F.concat(F.array_except("own", "in_hub"), F.array_except("in_hub", "own"))
    return both.select("hub", "class", "component", "outside", F.size("own").cast("bigint").alias("n"), F.size("in_hub").cast("bigint").alias("n_hub"), differing.alias("differing"))


def like_hub(similarity: int) -> Column:
    """Whether a member is similar to its hub.

    Similar sets of a and b shingles differ in at most ``(100 - similarity) * (a + b)
    / (100 + similarity)``.
    """
    return (100 + similarity) * F.size("differing").cast("bigint") <= (100 - similarity) * (F.col("n") + F.col("n_hub"))


def hub_links(members: DataFrame, similarity: int) -> DataFrame:
    """Links of the members outside a hub's component that are similar to the hub."""
    return members.where("outside").where(like_hub(similarity)).select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b"))


def candidates_by_difference(members: DataFrame, similarity: int) -> DataFrame:
    """All pairs around a hub that may be similar and aren't connected, by what they have in common against the hub.

    Near copies of one text share nearly all shingles, so these don't tell which of
    them are similar.  Their differences from the hub do.  If those of x and y have c
    shingles in common, x and y differ in ``size(x) + size(y) - 2 * c``.  A text that
    isn't similar to the hub thus needs over half of another's differences, and
    only the rarer ones of these are looked up.
    """
    more, less = 100 + similarity, 100 - similarity  # similar sets of a and b shingles differ in at most less * (a + b) / more
    each = members.select("hub", "class", "component", "n", "n_hub", F.size("differing").cast("bigint").alias("d"), (F.col("outside") & ~like_hub(similarity)).alias("apart"), F.explode("differing").alias("shingle"))
    shared = each.groupBy("hub", "shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    # The number of differences from this one on, rare ones first.  Those of one text only come before all others.
    left = F.row_number().over(Window.partitionBy("hub", "class").orderBy(F.desc("texts"), F.desc("shingle")))
    placed = each.join(shared, ["hub", "shingle"]).withColumn("left", left.cast("bigint"))
    x = placed.where("apart").where(2 * more * F.col("left") >= more * F.col("d") - less * (F.col("n") + F.col("n_hub")))
    y = placed.where(2 * more * F.col("left") > more * F.col("d") + less * (F.col("n_hub") - F.col("n")))
    entry = F.struct("class", "component", "n", "d", "left")
    met = x.select("hub", "shingle", entry.alias("x")).join(y.select("hub", "shingle", entry.alias("y")), ["hub", "shingle"]).where("x.component <> y.component")
    return pairs_of(met.where(2 * more * F.least("x.left", "y.left") >= more * (F.col("x.d") + F.col("y.d")) - less * (F.col("x.n") + F.col("y.n"))))


def likely(links: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """The ``links`` without those whose parities show that the sets differ too much.

    Similar sets of a and b shingles differ in at most ``(100 - similarity) * (a + b)
    / (100 + similarity)``.
    """
    known = classes.select("class", "n", "parity")
    both = links.join(known.toDF("a", "n_a", "odd_a"), "a").join(known.toDF("b", "n_b", "odd_b"), "b")
    words = F.least(F.size("odd_a"), F.size("odd_b"))

    def word(odd: str, i: Column) -> Column:
        """One word of the shorter length, from both halves if ``odd`` has twice as many."""
        return F.get(odd, i).bitwiseXOR(F.coalesce(F.get(odd, i + words), F.lit(0)))

    differing = F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), lambda total, i: total + F.bit_count(word("odd_a", i).bitwiseXOR(word("odd_b", i))))
    comparable = F.greatest(F.size("odd_a"), F.size("odd_b")) <= 2 * words
    return both.where(~comparable | ((100 + similarity) * differing <= (100 - similarity) * (F.col("n_a") + F.col("n_b")))).select("a", "b")


def shingle_sets(docs: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle set of each of ``classes`` (``class``, ``digest``, ``first_id``), from a text that has it."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        from xxhash import xxh128_digest

        known = WordHashes()
        for texts, digests in batches:
            found = (shingle_set(x.as_py(), shingle_words, known) for x in texts)
            yield pa.array([s.view(np.int64) if xxh128_digest(s.tobytes()) == d.as_py() else None for s, d in zip(found, digests)], pa.list_(pa.int64()))

    # Texts are hashed after the join, since the digest comes with it; most texts resemble no other.
    texts = docs.select("doc_id", "text").join(classes.select("class", "first_id", "digest"), F.col("doc_id").eqNullSafe(F.col("first_id")))
    return texts.select("class", sets("text", "digest").alias("shingles")).where("shingles is not null").dropDuplicates(["class"])


def confirmed(links: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The ``links`` whose shingle sets have ``similarity`` percent of their union in common."""
    both = links.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("in_a", "in_b")).cast("bigint").alias("shared"), (F.size("in_a").cast("bigint") + F.size("in_b")).alias("sizes"))
    return shared.where(100 * F.col("shared") >= similarity * (F.col("sizes") - F.col("shared"))).select("a", "b")


def similar_classes(docs: DataFrame, classes: DataFrame, sketches: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``classes`` that chains of similar sets connect.

    First each member of a list is compared with the smallest set and with a
    neighbour of its own size, another one in each list.  That connects most of
    each group.  Then all members of a list that are still apart are compared, beside
    a large component by their differences from a hub.  ``sketches`` has the sketch of
    each class.
    """
    def sets_of(found: DataFrame) -> DataFrame:
        return keep_table(shingle_sets(docs, classes.join(found.distinct(), "class"), shingle_words), "sets")

    def compared(candidates: DataFrame) -> DataFrame:
        links = keep_table(likely(candidates, sketches, similarity), "likely")
        return keep_table(confirmed(links, sets_of(links.select(F.explode(F.array("a", "b")).alias("class"))), similarity), "confirmed")

    lists = keep_table(inverted_lists(sketches, similarity), "lists")
    first = compared(first_candidates(lists, similarity))
    known = components(first).toDF("class", "component")
    mixed = keep_table(mixed_lists(lists, known), "mixed")
    around = keep_table(around_hubs(mixed.where(F.col("members") > FEW_MEMBERS), known, first), "around")
    members = keep_table(differences(around, sets_of(around.select(F.explode(F.array("class", "hub")).alias("class")))), "differences")
    rest = candidate_links(mixed.where(F.col("members") <= FEW_MEMBERS), known, similarity).unionByName(candidates_by_difference(members, similarity))
    return first.unionByName(hub_links(members, similarity)).unionByName(compared(rest))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of word shingles.

    Two documents are linked if ``similarity`` percent or more of the shingles in
    either are in both.  Reads ``doc_id`` and ``text`` and ignores other columns.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct ones) and
    ``component_id``, the smallest id of the group.  Null and blank texts have no
    shingles and are linked with nothing.  Null ids stay in the result and never
    name a group that has another id; repeated rows are in one group.

    Documents with equal sets count as one class, so copies are never compared.
    Texts already in one group aren't compared either; all others are that can be
    similar.
    """
    common = common_shingles(docs, shingle_words)
    sketched = docs.select("doc_id", sketch("text", shingle_words, similarity, common).alias("sketch"))
    # Rows are written with their numbers, since a second run could number them differently.
    marked = keep_table(sketched.select("doc_id", "sketch.*", F.monotonically_increasing_id().alias("row")), "sketches")
    classes = keep_table(marked.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("class")), "classes")
    sketches = marked.join(classes.select("class"), F.col("row") == F.col("class")).select("class", "n", "parity", "retained")
    linked = components(similar_classes(docs, classes, sketches, shingle_words, similarity)).withColumnRenamed("node", "class")
    joined = classes.select("class", "digest", "first_id").join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    named = joined.join(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("digest", "component_id")
    found = marked.select("doc_id", "digest", F.col("n").alias("n_shingles")).join(named, "digest", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
