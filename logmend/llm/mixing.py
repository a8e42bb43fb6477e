"""Mixing of sources to target weights with fixed-length blocks.

The words of a source are thought of as one long line, cut into blocks of fixed
length.  A source's target says how many blocks to draw.  The draws are dealt over the
output shards by a multinomial draw, and the n-th draw of a source is looked up in a
pseudorandom permutation of its blocks, so every block comes up once before any comes
up again.  Draws and documents then meet in a join on the block's index.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logmend.llm.running import running_total
from logmend.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
SEED = 20_250_101
CHUNK = 1 << 16


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   most_repeats: float) -> list[float]:
    """Split ``total`` by weight; no target exceeds ``most_repeats`` times its size."""
    targets, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_sources:
        scale = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * scale > most_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(most_repeats * sizes[i]) if full else weights[i] * scale
            left -= targets[i]
        open_sources -= full or open_sources
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0 .. ``size`` - 1 for each ``key``.

    A Feistel network over the next even power of two; values outside are sent
    through again until they land inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(4):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(step + 1))
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def _draw_plan(sources: list, seed: int, shards: int, block_words: int) -> list[tuple]:
    """Rows (source, output shard, first draw, draws, blocks) from ``sources``' targets."""
    plan = []
    for number, size, target in sources:
        blocks = -(-size // block_words)
        passes = int(target / size + 1e-9) if size else 0
        draws = passes * blocks + round(max(0.0, target - passes * size) / block_words)
        counts = np.random.default_rng([seed, number]).multinomial(draws, [1 / shards] * shards)
        first = 0
        for shard, count in enumerate(counts.tolist()):
            if count:
                plan.append((number, shard, first, count, blocks))
            first += count
    return plan


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS,
                output_shards: int = OUTPUT_SHARDS, seed: int = SEED, row: str | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs``; returns (documents, pieces of the mix).

    Sources in code point order, NULL last, take ``weights`` in turn.  Together they get
    ``share`` times all words; a source that would exceed ``most_repeats`` times its own
    words stops there and the rest is shared out again.

    Documents: ``row`` (a key of the row), ``doc_id``, ``size`` in words, ``source_size``,
    ``target`` of the source in words.  Pieces: ``row``, ``doc_id``, ``output_shard``,
    ``draw``, ``pass`` (how often the block came up before), ``first_word``, ``words``.

    Empty and NULL texts have no words and are never drawn.  Repeated rows count and
    are drawn each by themselves.  Only one row per source reaches the driver.  The same
    input, parameters and seed give the same mix.  ``row`` may name a column that numbers
    the rows; without it they are numbered here.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"), "doc_id", "source",
        # Spreads documents without an id like those with one.
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("spread"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document-sizes")
    found = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))],
                             share * sum(sizes), most_repeats)
    table = spark.createDataFrame(
        [(i, r[0], r[1], t) for i, (r, t) in enumerate(zip(found, targets))],
        "number int, _source string, source_size long, target double")
    placed = sized.join(table, sized["source"].eqNullSafe(table["_source"])).drop("_source")
    placed = placed.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "spread"))
    lined = running_total(placed, "number", F.col("size"), "_order", sum(r[2] for r in found))

    plan = spark.createDataFrame(
        _draw_plan(list(zip(range(len(found)), sizes, targets)), seed, output_shards, block_words),
        "number int, output_shard int, first long, draws long, blocks long")
    last = F.col("first") + F.col("draws") - 1
    draws = (plan.withColumn("from", F.explode(F.sequence("first", last, F.lit(CHUNK))))
             .withColumn("to", F.least(F.col("from") + (CHUNK - 1), last))
             .repartition("number", "output_shard", "from")
             .withColumn("draw", F.explode(F.sequence("from", "to")))
             .select("number", "output_shard", "draw",
                     F.floor(F.col("draw") / F.col("blocks")).alias("pass"),
                     _permuted(F.col("draw") % F.col("blocks"), F.col("blocks"),
                               F.col("number").cast("long") + seed).alias("block")))

    begin, end = F.col("before"), F.col("before") + F.col("size")
    ranges = lined.where("size > 0").select(
        "row", "doc_id", "number", begin.alias("begin"), end.alias("end"),
        F.explode(F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words)))
        .alias("block"))
    low = F.greatest("begin", F.col("block") * block_words)
    high = F.least("end", (F.col("block") + 1) * block_words)
    # Both sides grow with the input; the planner takes the draws for small without the hint.
    pieces = draws.hint("merge").join(ranges, ["number", "block"]).select(
        "row", "doc_id", "output_shard", "draw", "pass",
        (low - F.col("begin")).alias("first_word"), (high - low).alias("words"))
    return placed.select("row", "doc_id", "size", "source_size", "target"), pieces


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: ``docs`` with the words that each pass takes of a text.

    A document comes back once for every pass that takes words of it; a pass that takes
    them all leaves its text as it was, others join the taken words with single spaces.
    ``n_chars`` follows the text where ``docs`` has it.  Documents without words are left
    out.  Every row counts by itself, also one that repeats another or has no ``doc_id``;
    documents without a source form a source of their own.
    """
    return mixed_rows(materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")),
        "mixed-documents"), **options)


def mixed_rows(rows: DataFrame, **options) -> DataFrame:
    """:func:`mixed_texts` of the structs ``document``, which a key ``row`` tells apart.

    The rows are read twice, so ``row`` must come out the same each time.
    """
    _, pieces = mix_sources(rows.select("row", "document.doc_id", "document.source",
                                        "document.text"), row="row", **options)
    taken = pieces.groupBy("row", "pass").agg(
        F.array_sort(F.collect_set(F.struct("first_word", "words"))).alias("ranges"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        out = []
        for text, wanted in zip(texts, ranges):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            if sum(r["words"] for r in wanted) < len(words):
                words = [w for r in wanted
                         for w in words[r["first_word"]:r["first_word"] + r["words"]]]
                text = b" ".join(words).decode("utf-8", "replace")
            out.append(text)
        return pd.Series(out, dtype=object)

    columns = rows.schema["document"].dataType
    mixed = rows.join(taken, "row").select("document", cut("document.text", "ranges").alias("cut"))
    changed = {"text": F.col("cut")}
    if "n_chars" in columns.names:
        changed["n_chars"] = F.char_length("cut").cast(columns["n_chars"].dataType)
    return mixed.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in columns.names))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every row of ``documents`` the mix takes."""
    docs, pieces = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return docs.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
