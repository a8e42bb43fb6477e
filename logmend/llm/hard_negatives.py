"""Hard negatives: rows of another label that score nearly as high as a row's own positives.

The search is a threshold join.  Each block of rows gets an inverted index by dimension
that leaves out the last dimensions of every vector, as far as their norm alone cannot
lift a pair over the threshold.  Partial scores add up over the index; the norms left on
both sides then rule out most rows before the left-out dimensions are read.  Thresholds
start high and fall until every anchor has filled its windows, so nothing is missed.

Anchors go to the tasks in blocks of bounded size, and each block meets all rows where
they are stored: rows are never shuffled or copied per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmend.session import fresh_dir, materialize

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
ANCHOR_EVERY = 100
SCALE = 256
ANCHOR_BLOCK = 8192
TASK_ROWS = 4096
TASK_ANCHORS = 1024
INDEX_STEP = 8
EXACT_DOUBLE = 2.0 ** 53
# Falling thresholds: of positives, in percent of the anchor's product with itself; of
# negatives, in percent of the positive's score.  The last step always takes all.
POSITIVE_STEPS = (50, 25)
NEGATIVE_STEP = 95
LOWEST, HIGHEST = -(2 ** 63), 2 ** 63 - 1

FOUND = "anchor int, slot int, vec_id long, score long"
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


@dataclass(frozen=True)
class Anchors:
    """A block of anchors, each with windows of scores to fill, one per slot."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def part(self, rows: np.ndarray | slice) -> Anchors:
        return Anchors(*(getattr(self, f)[rows] for f in self.__dataclass_fields__))


def _norms_left(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from every dimension on, and 0 at the end."""
    squares = vectors.astype(np.float64)[:, ::-1] ** 2
    left = np.sqrt(np.cumsum(squares, axis=1))[:, ::-1]
    return np.c_[left, np.zeros(len(vectors))]


def scores_over(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may reach ``least`` of some anchor, and their exact scores with all anchors.

    Every pair at or above the anchor's ``least`` is among them.
    """
    order = np.argsort(-np.square(rows, dtype=np.float64).sum(axis=0), kind="stable")
    rows, anchors = rows[:, order], anchors[:, order]
    reach = np.abs(rows).max(initial=0) * float(np.abs(anchors).max(initial=0)) * rows.shape[1]
    kind = np.float64 if reach < EXACT_DOUBLE else np.int64
    rows, anchors = rows.astype(kind), anchors.astype(kind)
    row_left, anchor_left = _norms_left(rows), _norms_left(anchors)
    wanted = least.astype(np.float64) - 1e-9 * np.abs(least)  # norms are rounded
    with np.errstate(divide="ignore", invalid="ignore"):
        share = np.where(wanted > 0, wanted / anchor_left[:, 0], -np.inf).min(initial=np.inf)
    # Dimensions in the index: those before the norm left falls below every threshold.
    indexed = (row_left[:, :-1] >= share * (1 - 1e-9)).sum(axis=1)
    indexed = np.minimum(-(-indexed // INDEX_STEP) * INDEX_STEP, rows.shape[1])
    places = np.argsort(-indexed, kind="stable")
    places = places[:np.count_nonzero(indexed)] if share > 0 else places
    rows, row_left, indexed = rows[places], row_left[places], indexed[places]
    scores = np.zeros((len(rows), len(anchors)), kind)
    for start in range(0, rows.shape[1], INDEX_STEP):
        listed = np.count_nonzero(indexed > start)
        dims = slice(start, start + INDEX_STEP)
        scores[:listed] += rows[:listed, dims] @ anchors[:, dims].T
    bound = row_left[np.arange(len(rows)), indexed][:, None] * anchor_left[:, indexed].T
    open_rows = np.flatnonzero((scores + bound * (1 + 1e-9) >= wanted).any(axis=1))
    rest = rows[open_rows] * (np.arange(rows.shape[1]) >= indexed[open_rows, None])
    return places[open_rows], scores[open_rows] + rest @ anchors.T


def first_per_group(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int
                    ) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
    rank = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
    return order[rank < count]


def _search(anchors: Anchors, same_label: bool, count: int
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that finds the first ``count`` of its rows for every window of the anchors."""
    slots = anchors.lower.shape[1]

    def pairs(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lower: np.ndarray,
              begin: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        part = anchors.part(slice(begin, begin + TASK_ANCHORS))
        lower = lower[begin:begin + TASK_ANCHORS]
        places, scores = scores_over(vectors, part.vectors, lower.min(axis=1))
        ids, labels = ids[places], labels[places]
        fits = (labels[:, None] == part.labels) == same_label
        fits &= ids[:, None] != part.ids
        for slot in range(slots):
            row, anchor = np.nonzero(fits & (scores >= lower[:, slot]) &
                                     (scores <= part.upper[:, slot]))
            yield ((begin + anchor) * slots + slot, scores[row, anchor].astype(np.int64), ids[row])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64)] * 3  # window, score, id
        lower = anchors.lower.copy()
        for batch in batches:
            for start in range(0, len(batch), TASK_ROWS):
                ids, labels, lists = batch.slice(start, TASK_ROWS).columns
                vectors = lists.flatten().to_numpy().reshape(len(ids), -1)
                for begin in range(0, len(anchors.ids), TASK_ANCHORS):
                    found = pairs(ids.to_numpy(), labels.to_numpy(), vectors, lower, begin)
                    best = [np.concatenate(c) for c in zip(best, *found)]
                    best = [c[first] for first in [first_per_group(*best, count)] for c in best]
                # A full window only takes rows at least as good as its last one.
                last = np.flatnonzero(np.bincount(best[0], minlength=lower.size) == count)
                ends = np.searchsorted(best[0], last, side="right") - 1
                lower.reshape(-1)[last] = best[1][ends]
        window, score, ids = best
        yield pa.RecordBatch.from_arrays(
            [pa.array((window // slots).astype(np.int32)), pa.array((window % slots).astype(np.int32)),
             pa.array(ids), pa.array(score)], names=["anchor", "slot", "vec_id", "score"])

    return search


def _first_rows(rows: DataFrame, anchors: Anchors, same_label: bool, count: int) -> DataFrame:
    """The first ``count`` rows for every window, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(_search(anchors, same_label, count), FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _positives(rows: DataFrame, anchors: Anchors, count: int) -> list[np.ndarray]:
    """Anchor, place from 0, id and score of the first rows of each anchor's own label."""
    own = np.square(anchors.vectors, dtype=np.float64).sum(axis=1)
    waiting, done = np.arange(len(anchors.ids)), []
    for percent in (*POSITIVE_STEPS, None):
        lower = np.full(len(own), LOWEST) if percent is None else np.ceil(own * percent / 100)
        part = replace(anchors, lower=lower.astype(np.int64)[:, None]).part(waiting)
        found = _first_rows(rows, part, True, count).select("anchor", "rank", "vec_id", "score")
        anchor, rank, ids, score = (c.to_numpy() for c in found.toArrow().columns)
        full = np.bincount(anchor, minlength=len(waiting)) == count
        final = full[anchor] if percent is not None else np.full(len(anchor), True)
        done.append((waiting[anchor[final]], rank[final] - 1, ids[final], score[final]))
        waiting = waiting[~full]
        if not len(waiting):
            break
    return [np.concatenate(c) for c in zip(*done)]


def _negatives(rows: DataFrame, anchors: Anchors, positives: list[np.ndarray], width: int,
               count: int, least_percent: int) -> Iterator[DataFrame]:
    """The first rows of other labels for every positive, in tables of the result's columns."""
    anchor, place, ids, score = positives
    shape = (len(anchors.ids), width)
    upper, lower, positive_ids = np.full(shape, LOWEST), np.full(shape, HIGHEST), np.zeros(shape, int)
    known = score >= 0  # below zero, no score lies in the window
    anchor, place, ids, score = (c[known] for c in (anchor, place, ids, score))
    upper[anchor, place], positive_ids[anchor, place] = score, ids
    spark = rows.sparkSession
    for percent in sorted({max(NEGATIVE_STEP, least_percent), least_percent}, reverse=True):
        lower[anchor, place] = [-(-percent * s // 100) for s in score.tolist()]
        some = np.unique(anchor)
        if not len(some):
            return
        part = replace(anchors, lower=lower, upper=upper).part(some)
        found = materialize(_first_rows(rows, part, False, count), "hard-negatives")
        table = pa.table({
            "anchor": np.repeat(np.arange(len(some), dtype=np.int32), width),
            "slot": np.tile(np.arange(width, dtype=np.int32), len(some)),
            "anchor_id": np.repeat(part.ids, width), "positive_id": positive_ids[some].reshape(-1),
            "positive_score": part.upper.reshape(-1)})
        if percent > least_percent:
            full = found.where(F.col("rank") == count).select("anchor", "slot").toArrow()
            full = [c.to_numpy() for c in full.columns]
            is_full = np.zeros((len(some), width), bool)
            is_full[full[0], full[1]] = True
            table = table.filter(pa.array(is_full.reshape(-1)))
            # Filled windows are closed, the others are searched again further down.
            closed = np.zeros(shape, bool)
            closed[some] = is_full
            lower[closed] = HIGHEST
            still = ~closed[anchor, place]
            anchor, place, score = anchor[still], place[still], score[still]
        # At most ANCHOR_BLOCK anchors with ``width`` windows each.
        names = F.broadcast(spark.createDataFrame(table))
        yield found.join(names, ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT
                        ) -> DataFrame:
    """The first ``negatives`` rows of other labels for each anchor and each of its positives.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; scores are
    inner products and have to fit 64 bits.  ``is_anchor`` is a condition on these columns.
    Higher scores come first, then smaller ids.  An anchor's positives are its first
    ``positives`` other rows of the same label.  A negative scores from ``least_percent``
    percent of the positive's score up to that score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.
    Rows with a NULL id, label, vector or component take no part; repeated rows count once, and
    no row meets its own id.  Shorter vectors count as filled up with zeros.  Anchors without
    positives or without negatives in the window give no rows, nor does an empty table.
    """
    spark, numbers = rows.sparkSession, F.col("vector")
    rows = materialize(
        rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    numbers.cast("array<long>").alias("vector"), is_anchor.alias("is_anchor"))
        .where("vec_id is not null and label is not null and vector is not null")
        .where(~F.exists(numbers, lambda x: x.isNull())).distinct(), "labelled-vectors")
    count, size = rows.where("is_anchor").count(), rows.agg(F.max(F.size("vector"))).first()[0]
    out = fresh_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(out)
    if not count or not size:
        return spark.read.parquet(out)
    rows = rows.withColumn("vector", F.concat(numbers, F.array_repeat(
        F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))
    blocks = -(-count // ANCHOR_BLOCK)
    anchors = materialize(rows.where("is_anchor").withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "label", "vector"), F.lit(blocks))).sort("block"),
        "anchors")
    rows = rows.select("vec_id", "label", "vector")
    for block in range(blocks):
        ids, labels, lists = anchors.where(F.col("block") == block).select(
            *rows.columns).toArrow().combine_chunks().columns
        if not len(ids):
            continue
        vectors = lists.combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        every = Anchors(ids.to_numpy(), labels.to_numpy(), vectors,
                        np.full((len(ids), 1), LOWEST), np.full((len(ids), 1), HIGHEST))
        found = _positives(rows, every, positives)
        for part in _negatives(rows, every, found, positives, negatives, least_percent):
            part.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth id of the ``embeddings`` table.

    Components are scaled to whole numbers.  Every seventh id first gets the next of the ten
    labels: mislabelled neighbours, which a miner has to find.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (spark.read.parquet(f"{tables}/embeddings.parquet").where(finite)
            .select("vec_id", F.transform(numbers, lambda x: F.floor(x * SCALE)).alias("vector"),
                    F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10)
                    .otherwise(F.col("label")).alias("label")))
    return mine_hard_negatives(rows, F.col("vec_id") % ANCHOR_EVERY == 0)
