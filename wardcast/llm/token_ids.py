"""Texts as the token numbers of a sentencepiece vocabulary."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_CHARS = 1 << 18


@lru_cache(maxsize=1)
def load(model_path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Parts of a text whose tokens, one after the other, are those of the text.

    It is cut at single spaces, which the library puts before each part again.  No
    piece of the vocabulary may reach from one word into the next.
    """
    space, start = re.compile("(?<=[^ \u2581]) (?=[^ \u2581])"), 0
    while len(text) - start > chunk_chars and (cut := space.search(text, start + chunk_chars)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def encoder(model_path: str, end: bool = True) -> Callable[[pa.Array], pa.ListArray]:
    """A function that turns texts into their tokens under the sentencepiece BPE model at ``model_path``.

    With ``end`` the model's end token follows each text.  Null and empty texts have
    no other tokens.  The path must be readable on every executor; each Python
    worker loads it once.
    """

    def encode(texts: pa.Array) -> pa.ListArray:
        model = load(model_path)
        last, sizes, parts = np.array([model.eos_id()] if end else [], np.int32), [0], []
        for text in texts:
            tokens = [*(np.array(model.encode(x), np.int32) for x in chunks(text.as_py() or "")), last]
            parts += tokens
            sizes.append(sum(map(len, tokens)))
        return pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.concatenate([last[:0], *parts]))

    return encode
