"""Keep or drop texts by simple counts and by how far they are from ordinary text of a language.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.session import keep_table

SPACES = r"[\x20\x09-\x0D]+"
# No text has more words than this: strings end at 2^31 bytes.
MAX_POSITION = (1 << 30) - 1
# How many of a language's most frequent words the histogram has.
WORDS_PER_LANGUAGE = 24
# Character classes of the histogram; what is left is one more class.
CHARACTER_CLASSES = (r"[a-z]+", r"[A-Z]+", r"[0-9]+", r"[.,;:'\"()?-]+", r"[!#$%&*+/<=>@\\\[\]^_`{|}~]+", r"[\x00-\x20]+")


def _removed(text: Column, pattern: str) -> Column:
    """Number of characters that ``pattern`` matches."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("bigint")


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_order(words: Column, width: int = 3) -> Column:
    """Positions of all windows of ``width`` words, each under the first bits of its window's hash, in sorted order."""
    at = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - width))
    return F.sort_array(F.transform(at, lambda i: _window_hash(words, i, width).bitwiseAND(F.lit(~MAX_POSITION)).bitwiseOR(i.cast("bigint"))))


def _window_hash(words: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in range(width)))


def repeated_window_words(words: Column, order: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more.

    ``order`` is :func:`window_order`: neighbours in it that agree in the first
    bits are compared by their whole 64-bit hash.
    """
    alike = lambda x, y: F.coalesce(F.shiftright(x.bitwiseXOR(y), MAX_POSITION.bit_length()) == 0, F.lit(False))
    candidates = F.filter(order, lambda x, i: alike(x, F.get(order, i + 1)) | alike(x, F.get(order, i - 1)))
    at = F.transform(candidates, lambda x: x.bitwiseAND(F.lit(MAX_POSITION)).cast("int"))
    hashed = F.sort_array(F.transform(at, lambda i: F.struct(_window_hash(words, i, width).alias("key"), i.alias("at"))))

    def repeated(all_: Column) -> Column:
        twin = lambda w, i: F.equal_null(F.get(all_, i + 1)["key"], w["key"]) | F.equal_null(F.get(all_, i - 1)["key"], w["key"])
        return F.sort_array(F.transform(F.filter(all_, twin), lambda w: w["at"]))

    start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
    step = lambda sofar, at: F.struct(at.alias("last"), (sofar["n"] + F.least(F.lit(width), at - sofar["last"])).alias("n"))
    return F.aggregate(_let(hashed, repeated), start, step, lambda sofar: sofar["n"]).cast("bigint")


def common_words(docs: DataFrame, per_language: int = WORDS_PER_LANGUAGE) -> list[str]:
    """The most frequent words of each language in all its documents, without those that hold ASCII digits or signs."""
    words = docs.where("lang is not null").select("lang", F.explode(F.split("text", SPACES)).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n")).where(~F.rlike("word", F.lit(r"^$|[\x00-@\[-`{-\x7F]")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return sorted({r.word for r in counts.withColumn("rank", rank).where(F.col("rank") <= per_language).select("word").toLocalIterator()})


def text_counts(docs: DataFrame, common_words: Sequence[str]) -> DataFrame:
    """Counts of each whole text; null has no words.  Reads ``doc_id``, ``text`` and ``lang``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    words = docs.select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"), lines.alias("lines"))
    # Most characters are small letters: all else is counted in what remains without them.
    small, *others = CHARACTER_CLASSES
    words = words.withColumn("order", window_order(F.col("words"))).withColumn("rest", F.regexp_replace("text", small, ""))
    known = F.filter("words", lambda w: w.isin(*common_words))
    # Only words that the text has are counted in it.
    present = lambda k: _let(F.array_distinct(k), lambda d: F.struct(d.alias("words"), F.transform(d, lambda c: F.size(F.filter(k, lambda w: w == c))).alias("n")))
    listed = F.array(*map(F.lit, common_words)).cast("array<string>")
    seen = _let(_let(known, present), lambda p: F.transform(listed, lambda c: F.coalesce(F.get(p["n"], F.array_position(p["words"], c).cast("int") - 1), F.lit(0)).cast("bigint")))
    classes = [(F.length("text") - F.length("rest")).cast("bigint"), *(_removed(F.col("rest"), p) for p in others)]
    return words.select(
        "doc_id", "lang",
        F.size("words").cast("bigint").alias("n_words"),
        (F.length("text") - _removed(F.col("rest"), SPACES)).cast("bigint").alias("word_chars"),
        _removed(F.col("rest"), r"[#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), F.col("order")).alias("n_repeat_words"),
        F.array(*classes, F.length("text").cast("bigint")).alias("characters"),
        F.concat(seen, F.array(F.size("words").cast("bigint"))).alias("common"),
    )


def _shares(counts: Column) -> Column:
    """A histogram as shares, with a little of every class; the last entry is the total."""
    total = F.element_at(counts, -1).cast("double")
    return F.transform(F.slice(counts, 1, F.size(counts) - 1), lambda n: n / F.greatest(total, F.lit(1.0)))


def divergence(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two lists of shares, in bits.

    Lists may add up to less than one; what is missing is one more class.
    """
    rest = lambda x: F.concat(x, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(x, F.lit(0.0), lambda s, v: s + v))))
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    parts = F.zip_with(rest(a), rest(b), lambda p, q: (term(p, (p + q) / 2) + term(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, v: s + v)))


def language_references(counts: DataFrame, n_common: int) -> dict[str, tuple[list[float], list[float]]]:
    """Character and common-word shares of all text in each language: a few numbers per language."""
    sums = lambda name, n: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n + 1)))
    totals = counts.where("lang is not null and n_words > 0").groupBy("lang").agg(
        sums("characters", len(CHARACTER_CLASSES)).alias("characters"), sums("common", n_common).alias("common"))
    rows = totals.select("lang", _shares(F.col("characters")), _shares(F.col("common"))).toLocalIterator()
    return {lang: (characters, common) for lang, characters, common in rows}


def word_limits(counts: DataFrame, references: dict[str, tuple[list[float], list[float]]], min_words: int, spread: float) -> dict[str, float]:
    """How far common words of a text may be from each language's: its own texts' upper quartile and ``spread`` times their interquartile range."""
    own = F.coalesce(*(F.when(F.col("lang") == lang, divergence(_shares(F.col("common")), _literal(words))) for lang, (_, words) in references.items()), F.lit(None))
    quartiles = counts.where((F.col("n_words") >= min_words) & F.col("lang").isNotNull()).groupBy("lang").agg(F.percentile_approx(own, [0.25, 0.75], 10000).alias("q"))
    # The smallest part covers rounding where all texts are alike.
    return {lang: q[1] + spread * (q[1] - q[0]) + 1e-6 for lang, q in quartiles.toLocalIterator()}


def _literal(shares: list[float]) -> Column:
    return F.array(*map(F.lit, shares)).cast("array<double>")


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5, max_character_distance: float = 0.25,
                  word_spread: float = 1.5, min_judged_words: int = 100) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated three-word windows.  ``kept``: not
    failed, and close to the text of at least one language, both in character
    classes and in common words.  References, the common words themselves and
    their limits (:func:`word_limits`) come from all documents with a ``lang``.  Texts shorter than ``min_judged_words`` are too short for a histogram
    and pass that test, as all do when no document names a language.

    Reads ``doc_id``, ``text`` and ``lang``, ignores other columns, and gives one row
    for each input row.
    """
    common = common_words(docs)
    counts = keep_table(text_counts(docs, common), "text-counts")
    references = language_references(counts, len(common))
    limits = word_limits(counts, references, min_judged_words, word_spread) if references else {}
    shares = [(_literal(references[lang][0]), _literal(references[lang][1]), limit) for lang, limit in sorted(limits.items())]
    near = F.lit(not shares)
    for characters, words, limit in shares:
        near = near | ((divergence(_shares(F.col("characters")), characters) <= max_character_distance) & (divergence(_shares(F.col("common")), words) <= limit))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & (near | (F.col("n_words") < min_judged_words)))
