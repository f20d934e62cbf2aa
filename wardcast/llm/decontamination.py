"""Find and remove passages of benchmark texts in training documents.

Each shard of documents gets an FM-index over its words.  All test phrases are
searched backwards through it at once, with ranks from a wavelet matrix, and
their occurrences are located from sampled suffix positions.
"""

from __future__ import annotations

import pickle
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.warc import create_file, file_system
from wardcast.session import scratch_folder

# Digits, ASCII letters (lower-cased first) and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHARD_WORDS = 1 << 18
SAMPLING = 8
END, GAP, FIRST_WORD = 0, 1, 2


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


class Phrases:
    """The distinct test phrases of a set of items, as rows of word numbers over their own vocabulary."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers)) for w in words_of(text)]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                found.setdefault(tuple(words[i : i + width]), set()).update([item] if item is not None else [])
        self.vocabulary = list(numbers)
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.array([len(p) for p in found], np.int64)
        # Short phrases stand at the right end of their row.
        self.words = np.array([(0,) * (width - len(p)) + p for p in found], np.int32).reshape(len(found), width)


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, (n_symbols - 1).bit_length()))):
            ones = (symbols >> shift & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((shift, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for shift, before, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            start, position = (np.where(one, zeros + before[x], x - before[x]) for x in (start, position))
        return position - start


class FMIndex:
    """Search and locate phrases in ``symbols``, which end with the only END."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        suffixes = suffix_array(symbols)
        self.last = symbols[suffixes - 1]
        self.ranks = WaveletMatrix(self.last, n_symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        sampled = suffixes % SAMPLING == 0
        self.sampled, self.samples = np.concatenate([[0], np.cumsum(sampled)]), suffixes[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase: the last ``lengths`` symbols of its row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            active = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[active, -back]
            low[active] = self.smaller[symbol] + self.ranks.rank(symbol, low[active])
            high[active] = self.smaller[symbol] + self.ranks.rank(symbol, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back through the text up to the next sampled one."""
        found, steps, open_ = np.zeros_like(rows), np.zeros_like(rows), np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            here = rows[open_]
            known = self.sampled[here + 1] > self.sampled[here]
            found[open_[known]] = self.samples[self.sampled[here[known]]] + steps[open_[known]]
            open_, here = open_[~known], here[~known]
            symbol = self.last[here].astype(np.int64)
            rows[open_] = self.smaller[symbol] + self.ranks.rank(symbol, here)
            steps[open_] += 1
        return found


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length that is compared; only ties are sorted again."""
    n, bits = len(symbols), int(symbols.max()).bit_length()
    compared = 62 // bits  # as many symbols as one number holds
    key = np.zeros(n, np.int64)
    for ahead in range(compared):
        key = key << bits | np.roll(symbols, -ahead)
    order = np.argsort(key)
    starts = np.concatenate([[True], np.diff(key[order]) != 0])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    tied = np.flatnonzero(~starts | ~np.append(starts[1:], True))
    while len(tied):
        rows = order[tied]
        key = rank[rows] * n + rank[(rows + compared) % n]
        by_key = np.argsort(key)
        order[tied] = rows = rows[by_key]
        starts = np.concatenate([[True], np.diff(key[by_key]) != 0])
        rank[rows] = np.maximum.accumulate(np.where(starts, tied, 0))
        tied = tied[~starts | ~np.append(starts[1:], True)]
        compared *= 2
    return order


class Shard:
    """Documents whose words are indexed together, all of them, each document followed by a gap."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.symbols, self.texts, self.starts = array("q"), [], [0]

    def add(self, text: str | None) -> None:
        numbers = self.numbers
        self.symbols.extend([numbers.setdefault(w, len(numbers) + FIRST_WORD) for w in words_of(text)])
        self.symbols.append(GAP)
        self.texts.append(text)
        self.starts.append(len(self.symbols))

    def occurrences(self, blocks: Iterable[Phrases]) -> Iterator[tuple[int, dict, list[str]]]:
        """Document, span of words and items of every place where a phrase stands."""
        absent = len(self.numbers) + FIRST_WORD  # stands for words that no document has
        index, starts = FMIndex(np.append(np.array(self.symbols, np.int64), END), absent + 1), np.array(self.starts)
        for phrases in blocks:
            number = np.array([self.numbers.get(w, absent) for w in phrases.vocabulary], np.int64)
            low, high = index.search(number[phrases.words], phrases.lengths)
            times = np.maximum(high - low, 0)
            which = np.repeat(np.arange(len(times)), times)
            at = index.locate(np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times))
            document = np.searchsorted(starts, at, side="right") - 1
            first = at - starts[document]
            for i, start, stop, phrase in zip(document.tolist(), first.tolist(), (first + phrases.lengths[which]).tolist(), which.tolist()):
                yield i, {"start": start, "stop": stop}, phrases.items[phrase]


def without_spans(text: str, spans: list[dict]) -> str:
    """The text without the given spans of words; what surrounds them stays."""
    raw, kept, done = text.encode(), [], 0
    places = [m.span() for m in WORD.finditer(raw.lower())]
    for span in spans:
        kept.append(raw[done : places[span["start"]][0]])
        done = places[span["stop"] - 1][1]
    return b"".join([*kept, raw[done:]]).decode()


HITS = "struct<n_words: bigint, spans: array<struct<start: int, stop: int>>, items: array<string>, cleaned: string>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
ARROW_HITS = pa.struct([("n_words", pa.int64()), ("spans", SPANS), ("items", pa.list_(pa.string())), ("cleaned", pa.string())])


def merged(spans: list[dict]) -> list[dict]:
    """Spans in order, those that overlap or touch as one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["start"]):
        if out and span["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], span["stop"])
        else:
            out.append(dict(span))
    return out


def write_phrases(benchmark: DataFrame, width: int, block_bytes: int) -> list[str]:
    """Write the phrases of ``benchmark`` (item_id, text) as files in the shared folder; returns their paths.

    A file has the phrases of items with about ``block_bytes`` of text.
    """
    folder = scratch_folder(benchmark.sparkSession, "phrases")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(items: list[tuple[str | None, str | None]]) -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}"
            with create_file(path) as out:
                out.write(pickle.dumps(Phrases(items, width)))
            return pa.RecordBatch.from_pydict({"path": [path]})

        block, size = [], 0
        for item, text in ((i.as_py(), t.as_py()) for batch in batches for i, t in zip(*batch.columns)):
            block.append((item, text))
            size += len(text or "")
            if size >= block_bytes:
                yield written(block)
                block, size = [], 0
        if block:
            yield written(block)

    return [r.path for r in benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(write, "path string").toLocalIterator()]


@lru_cache(maxsize=1)
def read_phrases(path: str) -> Phrases:
    """The phrases of one file; a worker holds those of one file at a time."""
    system, at = file_system(path)
    with system.open_input_file(at) as file:
        return pickle.loads(file.read())


def search_documents(text: Column, phrase_files: list[str], clean: bool = False) -> Column:
    """Words of each text, the merged spans of words inside phrases, and the items that these come from.

    Each file of phrases is searched for in the whole text, and spans of all
    files are merged.  With ``clean``, also the text without these spans, where
    there are any.
    """

    def results(shard: Shard) -> Iterator[dict]:
        found: dict[int, tuple[list[dict], set[str]]] = {}
        for i, span, names in shard.occurrences(map(read_phrases, phrase_files)):
            spans, items = found.setdefault(i, ([], set()))
            spans.append(span)
            items.update(names)
        for i, text in enumerate(shard.texts):
            spans, items = found.get(i, ((), ()))
            spans = merged(spans)
            yield {"n_words": shard.starts[i + 1] - shard.starts[i] - 1, "spans": spans, "items": sorted(items), "cleaned": without_spans(text, spans) if clean and spans else None}

    @F.arrow_udf(HITS)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, shard = [], Shard()
            for text in batch:
                shard.add(text.as_py())
                if len(shard.symbols) >= SHARD_WORDS:
                    out += results(shard)
                    shard = Shard()
            if shard.texts:
                out += results(shard)
            yield pa.array(out, ARROW_HITS)

    return hits(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = 1 << 25) -> DataFrame:
    """Which words of each document lie inside a phrase of a benchmark text, and which items they come from.

    A phrase is ``width`` consecutive words of an item, or a whole item that is
    shorter.  Returns for each input row ``doc_id``, ``n_words``, ``n_hit`` (words
    inside phrases), ``spans`` (of word positions, start included, stop not) and
    ``items`` (their ids as text, sorted).  Null texts have no words; items without an id
    count as hits but aren't named; other columns are ignored.

    The phrases are written to files first, and each task holds those of one file at
    a time.  All files are searched for in the same scan of the documents.
    """
    found = search_documents(F.col("text"), write_phrases(benchmark, width, block_bytes))
    searched = docs.select("doc_id", "text").select("doc_id", found.alias("_hits")).select("doc_id", "_hits.n_words", "_hits.spans", "_hits.items")
    return searched.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["stop"] - x["start"]))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = 1 << 25) -> DataFrame:
    """``docs`` with the same columns and rows, its ``text`` without the passages that :func:`find_leaks` reports."""
    cleaned = search_documents(F.col("text"), write_phrases(benchmark, width, block_bytes), clean=True)["cleaned"]
    return docs.withColumn("text", F.coalesce(cleaned, "text"))
