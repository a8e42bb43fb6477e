"""Near duplicates by SimHash, found through the anchors of a covering code.

Comparing every fingerprint with every other is out of the question, so each one
is copied to nearby *anchors* and compared there only.  The anchors are the words
of a Hamming code: number the 64 bits from 0 and take all words in which the
numbers of the set bits have XOR zero.  Every 64-bit word lies within one bit
(the covering radius) of an anchor.

Two fingerprints that differ in at most d bits have a midpoint within d/2 bits,
rounded up, of both, and an anchor lies within one bit of that midpoint.  So it is
enough to copy a fingerprint to every anchor within the covering radius plus half
the threshold: 33 anchors at d = 2.  An anchor sees only words close to it, which
bounds its group by a constant (2,081 distinct fingerprints at d = 2) no matter
how many documents there are or how alike they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.llm.components import connected_components
from logmend.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text as a signed integer; 0 where it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = zip(starts, ends[size - 1:])
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b - 1], HASH_SEED) for a, b in spans),
                         dtype=np.uint64, count=len(words) - size + 1)
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(set_in * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of 64-bit SimHash fingerprints of a text column."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return fingerprints(text)


def _flips(radius: int) -> list[tuple[int, int]]:
    """Bit patterns of at most ``radius`` bits with the XOR of their bit numbers."""
    found = []
    for weight in range(radius + 1):
        for bits in combinations(range(BITS), weight):
            mask, syndrome = 0, 0
            for bit in bits:
                mask |= 1 << bit
                syndrome ^= bit
            found.append((syndrome, mask - (1 << BITS) if mask >> (BITS - 1) else mask))
    return found


def _syndrome(word: Column) -> Column:
    """XOR of the numbers of the set bits: the pattern that leads to an anchor."""
    total = F.lit(0)
    for k in range(6):
        mask = sum(1 << i for i in range(BITS) if i >> k & 1)
        mask = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        parity = F.bit_count(word.bitwiseAND(F.lit(mask))) % 2
        total = total + parity * (1 << k)
    return total.cast("int")


def local_links(words: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Link each word to the first of those it reaches within one anchor's group."""
    words = np.sort(words)
    left = np.arange(len(words))
    links = []
    while len(left) > 1:
        first, left = left[0], left[1:]
        edge = np.array([first])
        while len(edge) and len(left):
            # Unsigned, because bits are counted in the absolute value.
            apart = (words[left][:, None] ^ words[edge][None, :]).view(np.uint64)
            far = np.bitwise_count(apart)
            near = (far <= max_distance).any(axis=1)
            edge, left = left[near], left[~near]
            links += [(int(words[i]), int(words[first])) for i in edge]
    return links


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join distinct fingerprints up to ``max_distance`` bits apart.

    ``fingerprints`` has one column of distinct 64-bit integers.  The links are not
    all close pairs but connect exactly what those would connect.
    """
    spark, word = fingerprints.sparkSession, fingerprints.columns[0]
    radius = 1 + (max_distance + 1) // 2
    flips = spark.createDataFrame(_flips(radius), "syndrome int, flip long")

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([
            [{"a": a, "b": b} for a, b in local_links(np.asarray(g, np.int64), max_distance)]
            for g in groups])

    return (fingerprints.select(F.col(word).alias("word"), _syndrome(F.col(word)).alias("syndrome"))
            .join(F.broadcast(flips), "syndrome")  # as many rows as the code has patterns
            .groupBy(F.col("word").bitwiseXOR(F.col("flip")).alias("anchor"))
            .agg(F.collect_list("word").alias("words")).where(F.size("words") > 1)
            .select(F.explode(links("words")).alias("link")).select("link.*").distinct())


def find_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs`` with its near-duplicate group.

    Columns: ``doc_id``; ``fingerprint`` as 16 hexadecimal digits;
    ``component_id``, the smallest ``doc_id`` reachable over documents whose
    fingerprints differ in at most ``max_distance`` bits, the document included.

    Texts that are NULL, empty or white space have fingerprint zero and are linked
    like any other.  Repeated rows are each returned.  A NULL ``doc_id`` never
    names a group unless the group has no other.  Other columns are not read.
    """
    marked = materialize(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("word")),
                         "fingerprints")
    words = marked.groupBy("word").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(words.select("word"), max_distance))
    words = words.join(parts, words["word"] == parts["node"], "left").select(
        "word", "first_id", F.coalesce("component", "word").alias("component"))
    # Written, so that the join below reads both sides afresh and can split a hot fingerprint.
    named = materialize(
        words.join(words.groupBy("component").agg(F.min("first_id").alias("component_id")),
                   "component").select("word", "component_id"), "components")
    return marked.join(named, "word").select(
        "doc_id", F.lower(F.lpad(F.hex("word"), BITS // 4, "0")).alias("fingerprint"),
        "component_id")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return find_near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
