"""Tokenizers that keep the ids of words they have met."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

CACHED_WORDS = 1_000_000
CACHED_CHARS = 32
RUN_CHARS = 1 << 20

# A word ends before each space that follows something else than white space.
SPACED_WORD = re.compile(r".[^ ]*(?:(?<=\s) [^ ]*)*", re.DOTALL)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


BYTE_LETTERS = _byte_letters()
# Western letters as a byte-level vocabulary spells them; ASCII letters stand for themselves.
SPELLED_LETTERS = {letter: "".join(BYTE_LETTERS[b] for b in chr(letter).encode())
                   for letter in range(0xC0, 0x100)}


class TokenCache(dict):
    """Encodes texts that are cut into words, each distinct word once.

    ``encode`` gives the ids of a word.  The ids of a text have to be those of its words.
    """

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(word), np.int32).tobytes()
        if len(word) <= CACHED_CHARS:
            self[word] = ids
        return ids

    def encode_all(self, texts: Iterable[Iterable[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's ids."""
        if len(self) > CACHED_WORDS:
            self.clear()
        ids = [b"".join(map(self.__getitem__, words)) for words in texts]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.frombuffer(b"".join(ids), np.int32), sizes


def text_runs(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in runs of about ``RUN_CHARS`` characters; NULL counts as empty.

    Runs bound the memory of a batch.  A longer text is never cut, it ends its run.
    """
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run
