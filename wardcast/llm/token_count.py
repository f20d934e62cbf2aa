"""Token counts from a BPE vocabulary compiled into a deterministic transducer.

The vocabulary's merge rules are turned, state by state and as texts need them,
into a transducer over characters.  Each transition carries the change in the
number of tokens of the text read so far, so counting needs no token list.

A state keeps what later characters can depend on: for every suffix of the text
that could still grow into a longer piece, the piece that ends before that
suffix.  A byte-pair encoding is the only split in which each neighbouring pair
of pieces, merged on its own, gives that same pair back; this is what decides
which piece a new character ends.

Long texts are cut into chunks.  A chunk becomes a map from the state before it
to the state and count after it; the maps are composed pairwise, in a tree.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
SPACE_RUN = re.compile("(  +)([^ ]*)")
CHUNK_CHARS = 1 << 16
# Entries that a worker keeps before it starts over; results don't depend on it.
MAX_WORDS = 200_000
MAX_STATES = 500_000


class Bounded(dict):
    """A cache filled by ``make`` that is emptied when it reaches its bound."""

    def __init__(self, make, bound: int):
        super().__init__()
        self.make, self.bound = make, bound

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.bound:
            self.clear()
        self[key] = value
        return value


class State(dict):
    """A state of the transducer: from the next character to the next state and the change in tokens.

    ``suffix`` is the longest end of the text that may grow into a longer piece.
    ``ends`` has, for each such end: its length, the piece before it, and the
    tokens up to there less those of the whole text.
    """

    __slots__ = ("ends", "suffix", "transducer")

    def __init__(self, transducer: CountingTransducer, suffix: str, ends: tuple):
        self.transducer, self.suffix, self.ends = transducer, suffix, ends

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self[char] = self.transducer.compile(self, char)
        return step


class ChunkMap(NamedTuple):
    """What a chunk does to the state before it.

    ``head`` is the part before the first place that no piece reaches across; only
    its count depends on the state before the chunk.  ``count`` and ``exit``
    describe the rest, and ``exit`` is None where the chunk has no such place.
    """

    head: str
    count: int
    exit: State | None


class CountingTransducer:
    """Counts the tokens of a sentencepiece BPE vocabulary with byte fallback.

    ``scores`` maps each piece to its merge priority.  Pieces may hold the space
    mark only at their start, or consist of space marks alone.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.widest_run = max(len(p) for p in [SPACE, *scores] if not p.strip(SPACE))
        self.short_runs = [len(self.merge(SPACE * n)[0]) for n in range(self.widest_run)]
        self.scores = {p: score for p, score in scores.items() if p == SPACE or p.strip(SPACE)}
        self.longest = max(map(len, self.scores))
        self.chars = {p for p in self.scores if len(p) == 1}
        self.prefixes = {p[:i] for p in self.scores for i in range(1, len(p))}
        self.neighbours = {p[i : i + 2] for p in self.scores for i in range(len(p) - 1)}
        self.growth = Bounded(lambda piece: self.merge(piece)[1:], MAX_STATES)
        self.pairs = Bounded(lambda pair: self.stay_apart(*pair), MAX_STATES)
        self.words = Bounded(self.count_word, MAX_WORDS)
        self.restart()

    def restart(self) -> None:
        """Begin with an empty transducer; states in use keep working."""
        self.states: dict[tuple, State] = {}
        self.start = self.state("", ((0, None, 0),))

    def state(self, suffix: str, ends: tuple) -> State:
        known = self.states.get((suffix, ends))
        if known is None:
            known = self.states[suffix, ends] = State(self, suffix, ends)
        return known

    @classmethod
    def load(cls, path: str) -> CountingTransducer:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
        return cls({model.id_to_piece(i): model.get_score(i) for i in ids})

    def merge(self, text: str) -> tuple[list[str], list[tuple], list[tuple]]:
        """Apply the merge rules to a short text: best score first, then leftmost.

        Returns the pieces, and how the first and the last piece grew: each form
        it had, with the score of the merge that ended that form.
        """
        parts, first, last = list(text), [], []
        while joined := [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]:
            cost, i = min(joined)
            if i == 0:
                first.append((parts[0], cost))
            if i == len(parts) - 2:
                last.append((parts[-1], cost))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts, [*first, *((p, math.inf) for p in parts[:1])], [*last, *((p, math.inf) for p in parts[-1:])]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the text of ``a`` and ``b`` gives these two pieces back.

        It does unless, at some time, the forms that touch would merge with each
        other before either grows on its own side.
        """
        left, right = iter(self.growth[a][1]), iter(self.growth[b][0])
        (x, x_ends), (y, y_ends) = next(left), next(right)
        while True:
            cost = -self.scores.get(x + y, -math.inf)
            if cost < x_ends and cost <= y_ends and cost < math.inf:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                x, x_ends = next(left)
            else:
                y, y_ends = next(right)

    def compile(self, state: State, char: str) -> tuple[State, int]:
        """The state after one more character, and the change in the number of tokens."""
        suffix, ends = state.suffix, state.ends
        if char not in self.chars:  # spelled out in bytes, which never merge
            return self.start, len(char.encode())
        if suffix and suffix[-1] + char not in self.neighbours:  # no piece reaches across
            return self.start[char]
        for length, before, offset in ends:
            piece = suffix[len(suffix) - length :] + char
            if piece in self.scores and (before is None or self.pairs[before, piece]):
                change = offset + 1
                break
        else:
            raise ValueError(f"no encoding ends with {char!r}")
        grown = [(n + 1, before, offset - change) for n, before, offset in ends if suffix[len(suffix) - n :] + char in self.prefixes]
        longest = grown[-1][0] if grown else 0
        return self.state((suffix + char)[len(suffix) + 1 - longest :], ((0, piece, 0), *grown)), change

    def run(self, state: State, text: str) -> tuple[State, int]:
        count = 0
        for char in text:
            state, change = state[char]
            count += change
        return state, count

    def count_word(self, word: str) -> int:
        if len(self.states) > MAX_STATES:
            self.restart()
        return self.run(self.start, SPACE + word)[1]

    def space_stands_alone(self, word: str) -> bool:
        """Whether the space mark before ``word`` stays a piece of its own."""
        known = next((i for i, c in enumerate(word) if c not in self.chars), len(word))
        reached = {0: SPACE}
        for end in range(1, known + 1):
            for begin in range(max(0, end - self.longest), end):
                piece = word[begin:end]
                if begin in reached and piece in self.scores and self.pairs[reached[begin], piece]:
                    reached[end] = piece
        return known in reached

    def extra_spaces(self, run: int, word: str) -> int:
        """Tokens that a run of spaces before ``word`` has beyond those of one space.

        Space marks merge with each other last, from the left, into the widest piece.
        """
        alone = self.space_stands_alone(word)
        whole, rest = divmod(run - 1 + alone, self.widest_run)
        return whole + self.short_runs[rest] - alone

    def first_break(self, chunk: str) -> int | None:
        """The first place in a chunk from which on the state before it doesn't matter."""
        before = None
        for i, char in enumerate(chunk):
            if char == " " or char not in self.chars or (before and before + char not in self.neighbours):
                return i
            before = char
        return None

    def chunk_map(self, chunk: str) -> ChunkMap:
        at = self.first_break(chunk)
        if at is None:
            return ChunkMap(chunk, 0, None)
        first, *words = chunk[at:].split(" ")
        state, count = self.run(self.start, first)
        if words:
            *words, last = words
            state, change = self.run(self.start, SPACE + last)
            count += change + sum(map(self.words.__getitem__, words))
        return ChunkMap(chunk[:at], count, state)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.exit is None:
            return ChunkMap(a.head + b.head, b.count, b.exit)
        state, count = self.run(a.exit, b.head)
        return ChunkMap(a.head, a.count + count + b.count, state if b.exit is None else b.exit)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text; none for null and for an empty text."""
        if not text:
            return 0
        text, extra = " " + text.replace(SPACE, " "), 0
        if "  " in text:
            extra = sum(self.extra_spaces(len(m[1]), m[2]) for m in SPACE_RUN.finditer(text))
            text = SPACE_RUN.sub(r" \2", text)
        if len(text) <= chunk_chars:
            return extra + sum(map(self.words.__getitem__, text[1:].split(" ")))
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*pair) if len(pair) == 2 else pair[0] for pair in (maps[i : i + 2] for i in range(0, len(maps), 2))]
        return extra + maps[0].count  # the text begins with a space, so nothing is left in the head


_loaded: dict[str, CountingTransducer] = {}


def token_count(text: str | Column, model_path: str) -> Column:
    """Number of tokens of ``text`` under the sentencepiece BPE model at ``model_path``.

    Counts whole texts, without begin and end tokens.  The strings of special
    tokens inside a text count as ordinary text.  Null counts as empty.  The path
    must be readable on every executor; each Python worker loads it once.
    """

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if model_path not in _loaded:
            _loaded[model_path] = CountingTransducer.load(model_path)
        count = _loaded[model_path].count
        for texts in batches:
            yield pa.array([count(x.as_py()) for x in texts], pa.int64())

    return counted(F.col(text) if isinstance(text, str) else text)


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096) -> DataFrame:
    """Per document: its size in bytes and tokens, and whether it exceeds ``max_tokens``.

    Reads ``doc_id`` and ``text`` and ignores other columns.  One row comes out
    for each row that goes in, repeated rows and null ids included.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), token_count("text", model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
