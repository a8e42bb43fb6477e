"""Approximate nearest neighbours by inner product, through a neighbour graph.

The graph is built by NN-descent: neighbours of neighbours are likely neighbours, so
each round joins the nodes around every node with one another and keeps the best links.
A query then walks the finished graph greedily from its own place in it.

Vectors that are equal share one node, so a vector repeated across much of a table does
not fill the lists of all others.  Links are compared on 16-bit copies of the vectors;
the scores returned come from the vectors themselves, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from logmend.session import materialize

NEAREST = 20
QUERY_EVERY = 20
DEGREE = 40
BEAM = 120
START_GROUPS = 3
GROUP_NODES = 1024
JOIN_NODES = 256
SETTLED = 0.02
SEED = 7

LINKS = "node long, neighbour long, score float"


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Distinct ``vec_id``, ``vector`` (array of double), ``size`` (its length in space).

    Rows without an id and vectors that are NULL, zero, or hold a NULL or non-finite
    component are left out, and so are vectors of another dimension than most.
    """
    numbers = F.col("vector")
    rows = (rows.select(F.col(vec_id).cast("long").alias("vec_id"),
                        F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & numbers.isNotNull())
            .where(F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
            .withColumn("size", F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x * x)))
            .where("size > 0").distinct())
    common = (rows.groupBy(F.size("vector").alias("dimension")).count()
              .orderBy(F.desc("count"), "dimension").limit(1).select("dimension"))
    return rows.join(F.broadcast(common), F.size("vector") == F.col("dimension")).drop("dimension")


def _packed(vector: Column, size: Column, longest: float) -> Column:
    """Vectors as 16-bit numbers, scaled to at most one and lengthened to exactly one.

    The extra component makes the nearest vectors in space those of the largest inner
    product, whatever the lengths of the vectors.
    """

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series, sizes: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        scaled = np.stack(vectors.to_numpy()) / longest
        rest = np.sqrt(np.maximum(0, 1 - (sizes.to_numpy() / longest) ** 2))
        return pd.Series([v.tobytes() for v in np.c_[scaled, rest].astype(np.float16)])

    return pack(vector, size)


def _matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float16).reshape(len(packed), -1).astype(np.float32)


def local_join(ids: np.ndarray, vectors: np.ndarray, worst: np.ndarray, fresh: np.ndarray,
               degree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (from, to, score) inside one group that may enter a node's list.

    Pairs of which neither side is fresh met before.  A link has to beat the worst one
    its node has, and to be among the node's ``degree`` best of this group.
    """
    scores = vectors @ vectors.T
    scores[ids[:, None] == ids[None, :]] = -np.inf
    least = worst
    if len(ids) > degree:
        least = np.maximum(worst, np.partition(scores, -degree, axis=1)[:, -degree] - 1e-7)
    a, b = np.nonzero((scores > least[:, None]) & (fresh[:, None] | fresh[None, :]))
    return ids[a], ids[b], scores[a, b]


def _joined(groups: DataFrame, degree: int) -> DataFrame:
    """Links found inside ``groups``, rows with an array ``members``."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            ids, packed, worst, fresh = lists.flatten().flatten()
            ids, worst = ids.to_numpy(), worst.to_numpy()
            fresh = fresh.to_numpy(zero_copy_only=False)
            begin = 0
            found, waiting = [], 0
            for end in ends.tolist():
                part = slice(begin, end)
                found.append(local_join(ids[part], _matrix(packed[part].to_pylist()), worst[part],
                                        fresh[part], degree))
                waiting, begin = waiting + len(found[-1][0]), end
                if waiting > 1 << 18 or end == ends[-1]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found)],
                        names=["node", "neighbour", "score"])
                    found, waiting = [], 0

    return groups.select("members").mapInArrow(join, LINKS)


def _best(links: DataFrame, count: int) -> DataFrame:
    """The ``count`` best links of each node; known links stay known."""
    order = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    return (links.repartition("node").groupBy("node", "neighbour")
            .agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
            .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count)
            .drop("_rank"))


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE, settled: float = SETTLED) -> DataFrame:
    """Links ``node``, ``neighbour``, ``score`` from each node to about its nearest ones.

    ``nodes`` has ``node`` and ``packed``.  The first lists come from comparing random
    groups of nodes.  Rounds go on until less than a share ``settled`` of the links is
    new.  Nodes that very many others link to are dealt into several groups, anew in
    every round, so no group grows with the table.
    """
    count = nodes.count()
    spread = max(1, -(-count // GROUP_NODES))
    member = F.struct("node", "packed", F.lit(float("-inf")).cast("float").alias("worst"),
                      F.lit(True).alias("fresh"))
    starts = (nodes.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(
        START_GROUPS if spread > 1 else 1))))
        .groupBy("start", F.pmod(F.xxhash64("node", "start"), F.lit(spread)).alias("group"))
        .agg(F.collect_list(member).alias("members")))
    graph = materialize(_best(_joined(starts, degree).withColumn("fresh", F.lit(True)), degree),
                        "neighbour-graph")
    turn = 0
    while True:
        links, new = graph.agg(F.count("*"), F.count_if("fresh")).first()
        if new <= settled * links or spread == 1:
            return graph.select("node", "neighbour", "score")
        turn += 1
        worst = graph.groupBy("node").agg(
            F.when(F.count("*") >= degree, F.min("score")).otherwise(float("-inf"))
            .cast("float").alias("worst"))
        hubs = (graph.groupBy(F.col("neighbour").alias("hub")).count()
                .where(F.col("count") > JOIN_NODES)
                .select("hub", F.ceil(F.col("count") / JOIN_NODES).alias("pieces")))
        around = graph.select(F.col("node").alias("hub"), F.col("neighbour").alias("node"), "fresh")
        around = around.unionByName(
            graph.select(F.col("neighbour").alias("hub"), "node", "fresh"))
        groups = (around.join(hubs, "hub", "left").join(nodes.join(worst, "node"), "node")
                  .groupBy("hub", F.pmod(F.xxhash64("node", F.lit(turn)),
                                         F.coalesce("pieces", F.lit(1))).alias("piece"))
                  .agg(F.collect_list(F.struct("node", "packed", "worst", "fresh"))
                       .alias("members")))
        found = _joined(groups, degree).withColumn("fresh", F.lit(True))
        known = graph.withColumn("fresh", F.lit(False))
        graph = materialize(_best(known.unionByName(found), degree), "neighbour-graph")


@F.pandas_udf(FloatType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    if left.empty:
        return pd.Series([], dtype="float32")
    return pd.Series(np.einsum("ij,ij->i", _matrix(left.tolist()), _matrix(right.tolist())))


@F.pandas_udf(DoubleType())
def _inner_product(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([float(a @ b) for a, b in zip(left, right)], dtype="float64")


def greedy_search(queries: DataFrame, nodes: DataFrame, graph: DataFrame,
                  beam: int = BEAM) -> DataFrame:
    """The best nodes that each query reaches: ``node`` (the query), ``neighbour``.

    ``queries`` has ``node``, its place in the graph, and ``aim``, its packed vector.  A
    query keeps the ``beam`` best nodes seen and visits the neighbours of each of them
    once; it ends when it has visited all it keeps.
    """
    near = graph.select(F.col("node").alias("neighbour"), F.col("neighbour").alias("next"))
    near = near.unionByName(graph.select("neighbour", F.col("node").alias("next"))).distinct()
    near = materialize(near, "walks")
    target = nodes.select(F.col("node").alias("neighbour"), "packed")

    def scored(steps: DataFrame) -> DataFrame:
        return (steps.join(queries, "node").join(target, "neighbour")
                .select("node", "neighbour", _likeness("aim", "packed").alias("score"),
                        F.lit(True).alias("fresh")))

    own = queries.select("node", F.col("node").alias("neighbour"))
    first = own.join(near, "neighbour").select("node", F.col("next").alias("neighbour"))
    kept = materialize(_best(scored(own.unionByName(first)), beam), "beams")
    while not kept.where("fresh").isEmpty():
        steps = (kept.where("fresh").join(near, "neighbour")
                 .select("node", F.col("next").alias("neighbour")).distinct())
        known = kept.withColumn("fresh", F.lit(False))
        kept = materialize(_best(known.unionByName(scored(steps)), beam), "beams")
    return kept.select("node", "neighbour")


def nearest_neighbours(rows: DataFrame, is_query: Column, nearest: int = NEAREST,
                       vec_id: str = "vec_id", vector: str = "embedding", degree: int = DEGREE,
                       beam: int = BEAM) -> DataFrame:
    """The ``nearest`` rows of largest inner product for each row that is a query.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by ``vec_id``, and a query never finds its
    own id.  With fewer other rows, all are returned.

    Rows that ``usable_vectors`` leaves out are neither queries nor found.  Repeated rows
    count once.  An empty table gives an empty result.  Other columns are not read.
    """
    vectors = materialize(usable_vectors(rows, vec_id, vector), "vectors")
    longest = vectors.agg(F.max("size")).first()[0] or 1.0
    # Of equal vectors, a query can need no more than the first ids and one for itself.
    order = Window.partitionBy("vector").orderBy("vec_id")
    nodes = materialize(
        vectors.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= nearest + 1)
        .groupBy("vector").agg(F.min("vec_id").alias("first"), F.first("size").alias("size"),
                               F.collect_list("vec_id").alias("ids"))
        .select(F.xxhash64("first", "vector").alias("node"), "vector", "ids",
                _packed(F.col("vector"), F.col("size"), longest).alias("packed")), "nodes")
    graph = neighbour_graph(nodes.select("node", "packed"), degree)

    asked = materialize(vectors.where(is_query).join(nodes.select("vector", "node"), "vector")
                        .select(F.col("vec_id").alias("query_id"), "node"), "queries")
    places = asked.select("node").distinct().join(nodes, "node")
    aims = materialize(places.select("node", F.col("vector").alias("aim_vector"), _packed(
        F.transform("vector", lambda x: x * longest / F.sqrt(F.aggregate(
            "vector", F.lit(0.0), lambda s, y: s + y * y))), F.lit(longest), longest
    ).alias("aim")), "aims")
    found = greedy_search(aims.select("node", "aim"), nodes.select("node", "packed"), graph,
                          max(beam, nearest + 1))
    best = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    answers = (found.join(aims.select("node", "aim_vector"), "node")
               .join(nodes.select(F.col("node").alias("neighbour"), "vector", "ids"), "neighbour")
               .select("node", "ids", _inner_product("aim_vector", "vector").alias("score"))
               .select("node", "score", F.explode("ids").alias("vec_id"))
               .withColumn("place", F.row_number().over(best))
               .where(F.col("place") <= nearest + 1)
               .groupBy("node").agg(F.array_sort(F.collect_list(
                   F.struct("place", "vec_id", "score"))).alias("answers")))
    others = F.slice(F.filter("answers", lambda a: a["vec_id"] != F.col("query_id")), 1, nearest)
    return (asked.join(materialize(answers, "answers"), "node")
            .select("query_id", F.posexplode(others).alias("place", "answer"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "answer.vec_id",
                    "answer.score"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest vectors for every twentieth id of the ``embeddings`` table."""
    return nearest_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"),
                              F.col("vec_id") % QUERY_EVERY == 0)
