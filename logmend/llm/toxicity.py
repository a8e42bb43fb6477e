"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text: one trained on ordinary text, and
the same one continued with words that toxic text holds more often than chance explains.
Each word of a text is compressed with both.  Where the toxic dictionary saves bytes, and
leaves few to write, the word resembles toxic text.  How many words do so is turned into a
probability by weights calibrated on the labelled sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

SAMPLE_DOCUMENTS = 8000
SAMPLE_CHARACTERS = 16_384  # of each sampled document
EXCERPTS = 16
HELD_OUT_FOLDS = 5
TRAINING_WORDS = 16
DICTIONARY_BYTES = 16_384
LEVEL = 12
# Words counted: least bytes the toxic dictionary saves, most bytes it writes beyond a word it holds.
SAVINGS = ((1, 0), (2, 0), (3, 0), (2, 2), (3, 9))
LEAST_EVIDENCE = 8  # log likelihood ratio of a toxic word; grows with its documents in any language
CALIBRATION_PARTS = 3
# Zstandard stores tiny inputs as they are and looks for no match in the last 8 bytes.  So a
# word stands between a start that both dictionaries hold and an end; neither occurs in words.
START, END = b"!#%&@~^{}|<>=*+$", b"^~|@&%#!?"
CACHED_WORDS, CACHED_BYTES = 1 << 17, 64
PUNCTUATION = re.compile(rb"[!-/:-@\[-`{-~]+")


@dataclass(frozen=True)
class ToxicityModel:
    """What ``score`` needs: both dictionaries and the calibration weights."""

    ordinary: bytes
    toxic: bytes
    held: int = 0  # compressed size of a word that the toxic dictionary holds
    weights: tuple[float, ...] = ()


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    plain = (text or "").lower().encode("utf-8", "surrogatepass")
    return PUNCTUATION.sub(b" ", plain).split()


def split_windows(words: list[bytes], size: int) -> list[bytes]:
    return [b" " + b" ".join(words[i:i + size]) + b" " for i in range(0, len(words), size)]


def train_dictionaries(rows: list[tuple[str, int]]) -> ToxicityModel:
    """Dictionaries from (text, label) rows."""
    seen, documents, ordinary = (Counter(), Counter()), [0, 0], []
    for text, label in rows:
        words = split_words(text)
        seen[label].update(set(words))
        documents[label] += 1
        if not label:
            ordinary += split_windows(words, TRAINING_WORDS)
    order = np.random.default_rng(1).permutation(len(ordinary))
    ordinary = [ordinary[i] for i in order]
    try:
        base = zstandard.train_dictionary(DICTIONARY_BYTES, ordinary).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: take it as it is
        base = b"".join(ordinary)[-DICTIONARY_BYTES:]
    share = documents[1] / max(1, sum(documents))
    telling = sorted((n, w) for w, n in seen[1].items()
                     if _evidence(n, seen[0][w], share) >= LEAST_EVIDENCE)
    toxic = b" " + b" ".join(w for _, w in telling) + b" "
    model = ToxicityModel(b" " * len(toxic) + base + START, toxic + base + START)
    size = _compressor(model.toxic)
    return replace(model, held=int(np.median([size(w) for _, w in telling] or [0])))


def _evidence(toxic: int, ordinary: int, share: float) -> float:
    """How much better a word's own share of toxic documents explains its counts than ``share``."""
    own = toxic / (toxic + ordinary)
    if own <= share:
        return 0.0
    return toxic * log(own / share) + (ordinary and ordinary * log((1 - own) / (1 - share)))


def _compressor(dictionary: bytes) -> Callable[[bytes], int]:
    """Function from a word to its compressed size."""
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=content,
                                        write_content_size=False).compress
    return lambda word: len(compress(START + word + b" " + END))


def measure(model: ToxicityModel) -> Callable[[str | None], np.ndarray]:
    """Function from a text to counts and shares of words the toxic dictionary compresses better."""
    ordinary, toxic = _compressor(model.ordinary), _compressor(model.toxic)

    def sizes(word: bytes) -> tuple[int, int]:
        size = toxic(word)
        return ordinary(word) - size, size - model.held

    cached = lru_cache(CACHED_WORDS)(sizes)

    def one(text: str | None) -> np.ndarray:
        words = split_words(text)
        saved, left = np.array([(cached if len(w) <= CACHED_BYTES else sizes)(w) for w in words]
                               or [(0, 0)]).T
        hits = [int(((saved >= s) & (left <= most)).sum()) for s, most in SAVINGS]
        return np.array([1.0, *np.log1p(hits), 100 * hits[1] / (len(saved) + 20),
                         100 * hits[3] / (len(saved) + 20), float(hits[1] > 0),
                         np.log1p(len(saved))])

    return one


def features(text: Column, models: list[ToxicityModel], choice: Column) -> Column:
    """``measure`` of a text column, by the model whose position ``choice`` gives."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def measured(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        by = [measure(model) for model in models]
        for texts, chosen in batches:
            yield pd.Series([by[c](t) for t, c in zip(texts, chosen)], dtype=object)

    return measured(text, choice)


def calibrate(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a regularised logistic regression, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.5 * np.eye(len(weights))
        weights += np.linalg.solve(curve, rows.T @ (labels - p) - 0.5 * weights)
    return tuple(weights.tolist())


def held_out(doc_id: Column) -> Column:
    """Rows that training never sees: one in five, by checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_FOLDS == 0


def excerpts(text: Column, characters: int) -> Column:
    """The text, or where it is longer, as many characters in even pieces from all its parts."""
    size = max(1, characters // EXCERPTS)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(
        text, F.floor(i * (F.length(text) - size) / (EXCERPTS - 1)).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) > characters, F.array_join(pieces, " ")).otherwise(text)


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
          sample_characters: int = SAMPLE_CHARACTERS) -> ToxicityModel:
    """Fit the classifier on at most ``sample_documents`` labelled documents.

    The sample is taken by a hash of ``doc_id`` from all rows that are not held out and
    have a ``toxic`` label.  Of longer texts it holds ``sample_characters`` characters, in
    pieces from all parts of the text.  It is all that reaches the driver, so the driver
    never holds more than ``sample_documents * sample_characters`` characters.  Rows without
    a label or id take no part, a NULL text counts as empty, and of an id that repeats
    one text and one label count.  With fewer than two kinds of label every text scores 0.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("label"))
    known = known.where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(CALIBRATION_PARTS)).alias("part")
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").groupBy(
        "doc_id", "label").agg(F.min(excerpts(F.col("text"), sample_characters)).alias("text")).select(
        "text", "label", part)
    rows = sorted((r.text or "", int(r.label), r.part) for r in sample.collect())
    model = train_dictionaries([r[:2] for r in rows])
    if len({label for _, label, _ in rows}) < 2:
        return model  # nothing to tell apart: every text scores 0
    # Weights come from texts that the dictionaries at hand were not made from, as in use.
    others = [train_dictionaries([r[:2] for r in rows if r[2] != i])
              for i in range(CALIBRATION_PARTS)]
    measured = sample.select(features(F.col("text"), others, F.col("part")).alias("x"),
                             "label").toPandas()
    weights = calibrate(np.stack(measured["x"]), measured["label"].to_numpy(float))
    return replace(model, weights=weights)


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic."""
    if not model.weights:
        return F.lit(0.0)
    weighted = F.zip_with(features(text, [model], F.lit(0)), F.array(*map(F.lit, model.weights)),
                          lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``predicted``, which is 1 from a score of 0.5.

    Only the text is looked at.  NULL counts as empty and empty texts get a score too.
    Every row gives one row, repeated ones and those with a NULL id as well; columns of
    ``docs`` with the added names are replaced.
    """
    return docs.withColumn("score", score(F.col("text"), model)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def read_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Classifier trained on the ``labels`` of ``documents``."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    return train(read("documents"), read("labels"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every text of ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, read_model(spark, tables)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
