"""Removal of passages that an earlier document already holds, by joining equal blocks.

A passage is removed where whole windows of ``window_words`` words occur in a document
with a smaller id.  Consecutive windows with the same *anchor*, the word group with the
smallest hash among those inside the window, form one block.  Equal windows have equal
anchors, so a passage copied anywhere is cut into the same blocks again, apart from its
two ends.  Whole blocks are compared first, by hash, which costs a few bytes for some
twenty words; single windows only where an anchor occurs with several different blocks
around it.

No pairs of documents are formed.  Each distinct block and window is folded to the
first document that holds it before the shuffle, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.session import materialize

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
SEGMENT = 1 << 16
MULTIPLIER = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """Words of a text, separated by ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    both = []
    for base in (MULTIPLIER, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Grams:
    """Hashes of word groups of any length at any place of a word list."""

    def __init__(self, words: list[bytes], room: int) -> None:
        self.up, self.down = _powers(room)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes * self.up[:len(words)], out=self.sums[1:])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mix((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts])


def _segments(words: list[bytes], window: int) -> Iterator[tuple[int, int, Grams]]:
    """Parts of a long text: first window, number of windows, hashes."""
    windows = len(words) - window + 1
    for first in range(0, windows, SEGMENT):
        count = min(SEGMENT, windows - first)
        part = words[first:first + count + window - 1]
        yield first, count, Grams(part, SEGMENT + window)


def parse_blocks(text: str | None, window: int, anchor: int) -> list[np.ndarray]:
    """Blocks of a text: first word, number of windows, anchor hash, content hash."""
    found = [[], [], [], []]
    for first, count, grams in _segments(split_words(text), window):
        keys = grams.at(np.arange(count + window - anchor), anchor)
        inside = np.lib.stride_tricks.sliding_window_view(keys, window - anchor + 1)
        place = inside.argmin(axis=1) + np.arange(count)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        sizes = np.diff(starts, append=count)
        for column, values in zip(found, (
                starts + first, sizes, keys[place[starts]].view(np.int64),
                grams.at(starts, sizes + window - 1).view(np.int64))):
            column.append(values)
    return [np.concatenate(c) if c else np.empty(0, np.int64) for c in found]


def _read_blocks(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, columns = [], [[], [], [], []]
            for doc, text in zip(batch["doc_id"], batch["text"]):
                blocks = parse_blocks(text, window, anchor)
                ids.append(np.full(len(blocks[0]), doc, np.int64))
                for column, values in zip(columns, blocks):
                    column.append(values)
            if ids:
                names = ["start", "windows", "anchor", "content"]
                yield pd.DataFrame({"doc_id": np.concatenate(ids)} | {
                    name: np.concatenate(c) for name, c in zip(names, columns)})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        parse, "doc_id long, start int, windows int, anchor long, content long")


def find_copied_spans(docs: DataFrame, window_words: int = WINDOW_WORDS,
                      anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Word spans ``doc_id``, ``start``, ``end`` that an earlier document holds too.

    Together the spans of a document cover exactly the words of those windows
    whose word sequence also occurs in a document with a smaller ``doc_id``.
    """
    blocks = materialize(_read_blocks(docs, window_words, anchor_words), "blocks")
    shared = materialize(
        blocks.groupBy("anchor").agg(
            F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
            (F.min("content") != F.max("content")).alias("mixed"))
        .where("low < high").select("anchor", "mixed"), "shared-anchors")
    blocks = materialize(blocks.join(shared, "anchor"), "shared-blocks")
    first = materialize(
        blocks.groupBy("anchor", "content").agg(F.min("doc_id").alias("first")), "first-blocks")
    blocks = blocks.join(first, ["anchor", "content"])
    whole = blocks.where("doc_id > first").select(
        "doc_id", "start", (F.col("start") + F.col("windows") + (window_words - 1)).alias("end"))

    # Factor boundaries: the same anchor inside different blocks.
    edges = blocks.where("doc_id = first and mixed").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("blocks"))

    @F.pandas_udf("array<struct<start:int,anchor:long,words:long>>")
    def windows(texts: pd.Series, parts: pd.Series) -> pd.Series:
        out = []
        for text, wanted in zip(texts, parts):
            rows, wanted = [], sorted((b["start"], b["windows"], b["anchor"]) for b in wanted)
            for begin, count, grams in _segments(split_words(text), window_words):
                for start, size, key in wanted:
                    if begin <= start < begin + count:
                        at = np.arange(start - begin, start - begin + size)
                        words = grams.at(at, window_words).view(np.int64)
                        rows += [{"start": start + i, "anchor": key, "words": int(w)}
                                 for i, w in enumerate(words)]
            out.append(rows)
        return pd.Series(out)

    single = materialize(
        docs.select("doc_id", "text").join(edges, "doc_id")
        .select("doc_id", F.explode(windows("text", "blocks")).alias("w")).select("doc_id", "w.*"),
        "boundary-windows")
    least = materialize(
        single.groupBy("anchor", "words").agg(F.min("doc_id").alias("first"),
                                              F.max("doc_id").alias("last"))
        .where("first < last").drop("last"), "first-windows")
    partial = single.join(least, ["anchor", "words"]).where("doc_id > first").select(
        "doc_id", "start", (F.col("start") + window_words).alias("end"))
    return whole.unionByName(partial)


def remove_copied_spans(docs: DataFrame, window_words: int = WINDOW_WORDS,
                        anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``docs`` with the words left of each text once copied passages are gone.

    Adds ``n_words``, ``n_removed`` and ``kept_text``: the remaining words joined by
    single spaces.  A word goes if some window of ``window_words`` words around it
    also occurs in a document with a smaller ``doc_id``; windows are judged on the
    texts as given.  Texts shorter than a window, NULL ones and documents without a
    ``doc_id`` lose nothing.  A ``doc_id`` names one text: rows that repeat it get
    the same spans.  Columns of ``docs`` that have one of the added names are replaced.
    """
    added = ("n_words", "n_removed", "kept_text")
    spans = find_copied_spans(docs, window_words, anchor_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, cuts in zip(texts, spans):
            words = split_words(text)
            total = len(words)
            if cuts is not None and len(cuts):
                change = np.zeros(total + 1, np.int32)
                edges = np.minimum([(c["start"], c["end"]) for c in cuts], total)
                np.add.at(change, edges[:, 0], 1)
                np.add.at(change, edges[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((total, total - len(words), b" ".join(words).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    given = F.struct(*(c for c in docs.columns if c not in added)).alias("document")
    joined = docs.select("doc_id", "text", given).join(spans, "doc_id", "left")
    return joined.select("document", cut("text", "spans").alias("cut")).select(
        "document.*", *(F.col("cut")[c].alias(c) for c in added))


def copied_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages seen before."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_copied_spans(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
