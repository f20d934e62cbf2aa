"""Label the languages of a text, word by word, with a penalty for switching."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (2, 3, 4)
SCORED_BYTES = 1 << 20
LABELLED_BYTES = 1 << 21
SPACE = 32
# First UTF-8 bytes of each script; all other bytes belong to Latin.
SCRIPT_BYTES = {
    "Greek": range(0xCE, 0xD0), "Cyrillic": range(0xD0, 0xD5), "Hebrew": range(0xD6, 0xD8), "Arabic": range(0xD8, 0xDE),
    "Indic and Thai": range(0xE0, 0xE1), "kana": range(0xE3, 0xE4), "Han": range(0xE4, 0xEA), "Hangul": range(0xEA, 0xEE),
}
SCRIPT_OF_BYTE = np.zeros(256, np.uint8)
for _number, _bytes in enumerate(SCRIPT_BYTES.values(), 1):
    SCRIPT_OF_BYTE[list(_bytes)] = _number
N_SCRIPTS = len(SCRIPT_BYTES) + 1
LETTER = np.zeros(256, bool)
LETTER[ord("a") : ord("z") + 1] = LETTER[0x80:] = True


class Words(NamedTuple):
    """The words of some texts: runs of letters, as places in one array of bytes."""

    letters: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    script: np.ndarray


def words_of(texts: list[str | None]) -> Words:
    raw = [(t or "").lower().encode() for t in texts]
    data = np.frombuffer(b" " + b"".join(r + b" " for r in raw), np.uint8)
    letters = np.where(LETTER[data], data, SPACE).astype(np.uint32)
    edges = np.flatnonzero(np.diff((letters != SPACE).astype(np.int8)))
    begin, end = edges[::2] + 1, edges[1::2] + 1
    text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), begin - 1, side="right")
    script = np.maximum.reduceat(SCRIPT_OF_BYTE[data], begin) if len(begin) else np.zeros(0, np.uint8)
    return Words(letters, begin, end, text, script)


def grams(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each order, a bucket for the bytes that end at each place; 0 if they aren't inside one word and its edges."""
    inner = letters != SPACE
    for k, order in enumerate(ORDERS):
        n = len(letters) - order + 1
        code, whole = letters[:n].copy(), np.ones(n, bool)
        for i in range(1, order):
            code *= np.uint32(257)
            code += letters[i : n + i]
            if i < order - 1:
                whole &= inner[i : n + i]
        code *= np.uint32(0x9E3779B1)
        code >>= np.uint32(32 - BUCKETS.bit_length() + 1)
        code *= whole
        yield k, np.concatenate([np.zeros(order - 1, np.uint32), code])


class LanguageModel(NamedTuple):
    languages: list[str]
    tables: np.ndarray  # log-likelihood by order, bucket and language
    allowed: np.ndarray  # by script and language

    def scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word in each language, for languages that use its script."""
        total = np.zeros((len(words.letters) + 1, len(self.languages)), np.float32)
        for k, buckets in grams(words.letters):
            total[:-1] += self.tables[k].take(buckets, axis=0)
        # Sums from each word's first byte to the edge after it; those between words are dropped.
        scores = np.add.reduceat(total, np.column_stack([words.begin, words.end + 1]).ravel())[::2] / len(ORDERS)
        return np.where(self.allowed[words.script], scores, scores.min(initial=0) - 1e3).astype(np.float32)


def count_grams(samples: DataFrame) -> DataFrame:
    """How often each language (``lang``) has each bucket of each order, and each script (as order -1)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words = words_of([text.as_py()])
                own = sums.setdefault(lang, np.zeros((len(ORDERS) + 1, BUCKETS), np.int64))
                for k, buckets in grams(words.letters):
                    own[k] += np.bincount(buckets, minlength=BUCKETS)
                own[-1, :N_SCRIPTS] += np.bincount(words.script, minlength=N_SCRIPTS)
        for lang, own in sums.items():
            order, bucket = np.nonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(order), "part": order, "bucket": bucket, "n": own[order, bucket]})

    return samples.select("lang", "text").mapInArrow(count, "lang string, part bigint, bucket bigint, n bigint").groupBy("lang", "part", "bucket").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, sample_per_language: int = 2000, min_script_share: float = 0.01) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of about ``sample_per_language`` documents of each language.

    The sample is the documents whose text hashes lowest, so it is the same on
    every run.  Rows without text or language teach nothing.  What reaches the
    driver is bounded by the number of languages times that of buckets.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).toLocalIterator()}
    languages = sorted(sizes)
    share = F.coalesce(*(F.when(F.col("lang") == x, min(1.0, sample_per_language / n)) for x, n in sizes.items()), F.lit(0.0))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    counts = np.zeros((len(ORDERS) + 1, BUCKETS, len(languages)))
    for lang, part, bucket, n in count_grams(known.where(place < share)).toLocalIterator():
        counts[part, bucket, languages.index(lang)] = n
    grams_, scripts = counts[:-1] + 0.5, counts[-1, :N_SCRIPTS]
    tables = np.log(grams_ / grams_.sum(axis=1, keepdims=True)).astype(np.float32)
    tables[:, 0] = 0
    allowed = scripts >= min_script_share * np.maximum(1, scripts.sum(axis=0))
    return LanguageModel(languages, tables, allowed | ~allowed.any(axis=1, keepdims=True))


def best_labels(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of all words by Viterbi's algorithm; a change of label inside a text costs ``penalty``.

    ``sizes`` has the number of words of each text.  All texts advance together,
    longest first, so that each step is one operation on those still going.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, going = (np.cumsum(sizes) - sizes)[order], np.searchsorted(np.sort(-sizes), -np.arange(sizes.max(initial=0)), side="left")
    came_from = np.zeros(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t, n in enumerate(going):
        here, v = starts[:n] + t, value[:n]
        if t:
            best = v.argmax(axis=1)
            switched = v[np.arange(n), best][:, None] - penalty
            came_from[here] = np.where(v >= switched, stay, best[:, None])
            v = np.maximum(v, switched)
            v -= v.max(axis=1, keepdims=True)
        value[:n] = v + scores[here]
    labels = np.zeros(len(scores), np.int64)
    current = value.argmax(axis=1)
    for t in reversed(range(len(going))):
        here = starts[: going[t]] + t
        labels[here] = current[: going[t]]
        current[: going[t]] = came_from[here, current[: going[t]]]
    return labels


LABELS = "struct<lang: string, score: double, spans: array<struct<lang: string, start: int, stop: int>>>"
ARROW_LABELS = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))])


def label_languages(text: str | Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """The main language of each whole text, its share of the letters, and the spans of words in each language.

    ``und`` with score 0 for null, for a text without letters, and if the model
    has learned no language.  Of languages with equal shares the first by name wins.
    """

    def label(texts: list[str | None]) -> Iterator[dict]:
        parts, scores, block, size = [], [], [], 0
        for i, t in enumerate(texts):
            block.append(t)
            size += len(t or "")
            if size >= SCORED_BYTES or i == len(texts) - 1:
                words = words_of(block)
                scores.append(model.scores(words))
                parts.append((np.bincount(words.text, minlength=len(block)), words.end - words.begin))
                block, size = [], 0
        sizes, letters = (np.concatenate(x) for x in zip(*parts))
        labels = best_labels(np.concatenate(scores), sizes, penalty)
        for t, stop, n in zip(texts, np.cumsum(sizes), sizes):
            own = labels[stop - n : stop]
            if not n or not any(map(str.isalpha, t)):
                yield {"lang": "und", "score": 0.0, "spans": []}
                continue
            shares = np.bincount(own, letters[stop - n : stop], minlength=len(model.languages))
            cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), int(n)]
            best = int(shares.argmax())
            yield {"lang": model.languages[best], "score": float(shares[best] / shares.sum()), "spans": [{"lang": model.languages[own[a]], "start": a, "stop": b} for a, b in zip(cuts, cuts[1:])]}

    @F.arrow_udf(LABELS)
    def labelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, texts, size = [], [], 0
            for i, t in enumerate(batch):
                texts.append(t.as_py())
                size += len(texts[-1] or "")
                if size >= LABELLED_BYTES or i == len(batch) - 1:
                    out += label(texts) if model.languages else [{"lang": "und", "score": 0.0, "spans": []}] * len(texts)
                    texts, size = [], 0
            yield pa.array(out, ARROW_LABELS)

    return labelled(F.col(text) if isinstance(text, str) else text)
