"""Byte-level BPE encoding and decoding by speculation and verification.

Merging pair by pair in order of rank is exact but slow.  Here the longest vocabulary
entry is taken greedily at each place of a word, which mostly gives the same tokens.
Tokens are right exactly if each stands for itself and each adjacent pair, merged from
its bytes alone, falls into the same two tokens again.  All pairs of a batch are looked
up together in a table of known answers; only words with a failing pair are merged
exactly.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# How byte-level BPE splits text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 800_000
CACHED_PAIRS = 1_000_000
BATCH_CHARS = 1 << 20
TOKEN_BITS = 32
TOKEN_MASK = (1 << TOKEN_BITS) - 1
NO_MERGE = 1 << 62
LONG_WORD = 256


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for the contents of a ``tokenizer.json`` file."""

    def __init__(self, source: str) -> None:
        described = json.loads(source)
        letters = _byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocabulary = {spell(t): i for t, i in described["model"]["vocab"].items()}
        self.ids = vocabulary
        self.longest = max(map(len, vocabulary))
        self.size = 1 + max([*vocabulary.values(), *(t["id"] for t in described["added_tokens"])])
        self.spelled = [b""] * self.size
        for token, i in vocabulary.items():
            self.spelled[i] = token
        self.merges = {}  # pair of tokens -> rank of the merge and the token it makes
        for rank, pair in enumerate(described["model"]["merges"]):
            a, b = map(spell, pair if isinstance(pair, list) else pair.split(" "))
            self.merges[vocabulary[a] * self.size + vocabulary[b]] = (
                rank << TOKEN_BITS | vocabulary[a + b])
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        for token, i in self.added.items():
            self.spelled[i] = token.encode()
        names = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None
        self.words = regex.compile(WORD_PATTERN)
        self.known: dict[str, bytes] = {}  # word -> its token ids as 32-bit integers
        self.pairs: dict[int, bool] = {}

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: join the pair of lowest rank, leftmost first, until none is left."""
        look, size = self.merges.get, self.size
        parts = [self.ids[word[i:i + 1]] for i in range(len(word))]
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        ranks = [look(a * size + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            parts[i:i + 2] = [best & TOKEN_MASK]
            del ranks[i]
            if i:
                ranks[i - 1] = look(parts[i - 1] * size + parts[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = look(parts[i] * size + parts[i + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same with a heap of pairs, for words of any length."""
        look, size, end = self.merges.get, self.size, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pairs = ((look(a * size + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        heap = [p for p in pairs if p[0] is not None]
        heapify(heap)
        while heap:
            merged, i = heappop(heap)
            j = after[i]
            if parts[i] < 0 or j == end or look(parts[i] * size + parts[j]) != merged:
                continue  # one of the two has been merged otherwise since
            parts[i], parts[j], after[i] = merged & TOKEN_MASK, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end:
                    value = look(parts[left] * size + parts[after[left]])
                    if value is not None:
                        heappush(heap, (value, left))
        return [p for p in parts if p >= 0]

    def propose(self, word: bytes) -> list[int]:
        """Greedy guess: the longest vocabulary entry at each place."""
        tokens, at, end = [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest)
            while (token := self.ids.get(word[at:stop])) is None:
                stop -= 1
            tokens.append(token)
            at = stop
        return tokens

    def _stands(self, pair: int) -> bool:
        """Whether two adjacent tokens, or one followed by itself as a marker, are stable."""
        a, b = divmod(pair, self.size + 1)
        tokens = [a] if b == self.size else [a, b]
        return self.merge(b"".join(self.spelled[t] for t in tokens)) == tokens

    def learn(self, words: list[str]) -> None:
        """Encode new words: propose, test all adjacent pairs at once, merge the failures."""
        spelled = [w.encode("utf-8", "surrogatepass") for w in words]
        proposed = [self.propose(w) for w in spelled]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(lengths.sum()))
        ends = np.cumsum(lengths)
        after = np.append(flat[1:], self.size)
        after[ends - 1] = self.size  # the last token is tested alone
        pairs, places = np.unique(flat * (self.size + 1) + after, return_inverse=True)
        if len(self.pairs) + len(pairs) > CACHED_PAIRS:
            self.pairs.clear()
        right = np.empty(len(pairs), bool)
        for i, pair in enumerate(pairs.tolist()):
            if (known := self.pairs.get(pair)) is None:
                known = self.pairs[pair] = self._stands(pair)
            right[i] = known
        good = np.logical_and.reduceat(right[places], ends - lengths)
        for i in np.flatnonzero(~good):
            proposed[i] = self.merge(spelled[i])
        self.known.update((w, np.array(p, np.int32).tobytes()) for w, p in zip(words, proposed))

    def _pieces(self, text: str) -> list[str]:
        return self.words.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = []
        for text in texts:
            if self.added_pattern and self.added_pattern.search(text):
                parts = self.added_pattern.split(text)
                split.append([p if i % 2 else self._pieces(p) for i, p in enumerate(parts)])
            else:
                split.append([self._pieces(text)])
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = {w for parts in split for p in parts if isinstance(p, list) for w in p}
        if new := new.difference(self.known):
            self.learn(list(new))
        look = self.known.__getitem__
        return [np.frombuffer(b"".join(
            b"".join(map(look, p)) if isinstance(p, list) else np.int32(self.added[p]).tobytes()
            for p in parts), np.int32) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _model(source: str) -> ByteBpe:
    return ByteBpe(source)


def _runs(texts: pd.Series) -> Iterator[list[str]]:
    """Texts in runs of about ``BATCH_CHARS`` characters, so word lists stay small."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= BATCH_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode(text: Column, source: str) -> Column:
    """Token ids of a text column; ``source`` is the text of a ``tokenizer.json`` file.

    NULL counts as empty, and an empty text has no tokens.  The tokenizer's added tokens
    are recognised in the text.
    """

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(source)
        for texts in batches:
            for run in _runs(texts):
                yield pd.Series(model.encode(run), dtype=object)

    return ids(text)


def decode(ids: Column, source: str) -> Column:
    """Text of a column of token ids, added tokens included."""

    @F.pandas_udf(StringType())
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(source)
        for batch in batches:
            yield pd.Series([None if x is None else model.decode(x) for x in batch], dtype=object)

    return text(ids)


def round_trip(text: Column, source: str) -> Column:
    """Struct of ``ids`` and the text ``decoded`` from them, in one pass over the texts."""

    @F.pandas_udf(StructType([StructField("ids", ArrayType(IntegerType())),
                              StructField("decoded", StringType())]))
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(source)
        for texts in batches:
            for run in _runs(texts):
                ids = model.encode(run)
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                    "decoded": [model.decode(x) for x in ids]})

    return both(text)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the text read back from them.

    ``tokenizer`` is the path of a ``tokenizer.json`` file on the driver.  Repeated rows,
    NULL ids and other columns pass through; columns with the added names are replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    return docs.withColumn("_tokens", round_trip(F.col("text"), source)).withColumns(
        {"token_ids": F.col("_tokens.ids"), "decoded": F.col("_tokens.decoded")}).drop("_tokens")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the decoded text.

    Without a path the tokenizer is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_documents(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every text of ``documents`` and what they decode to, as digests."""
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"))
