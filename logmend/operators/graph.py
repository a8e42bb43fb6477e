"""Reachability over a directed graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.session import materialize


def reachability(edges: DataFrame, src: str = "source", dst: str = "target") -> DataFrame:
    """All ordered pairs ``(source, target)`` joined by a path, with the fewest hops.

    Path doubling in the (min, +) sense: each round joins the known pairs with
    themselves, ``(a, b, h1) + (b, c, h2) -> (a, c, h1 + h2)``, and keeps the
    smallest hop count per pair.  After round ``k`` every shortest path of up
    to ``2^k`` hops is known, so it stops after about log2(longest shortest
    path) rounds, once a round changes neither the pairs nor their hops.  The
    edge list is written once; each round's pairs are persisted and the
    previous round's released, so a lost executor recomputes at most
    log2(path length) rounds from the written edges.
    """
    reach = materialize(
        edges.select(F.col(src).alias("source"), F.col(dst).alias("target"))
        .distinct().withColumn("hops", F.lit(1)),
        "reach")
    state = reach.agg(F.count(F.lit(1)), F.sum("hops")).first()
    while True:
        a, b = reach.alias("a"), reach.alias("b")
        longer = a.join(b, F.col("a.target") == F.col("b.source")).select(
            F.col("a.source").alias("source"), F.col("b.target").alias("target"),
            (F.col("a.hops") + F.col("b.hops")).alias("hops"))
        merged = reach.unionByName(longer).groupBy("source", "target") \
            .agg(F.min("hops").alias("hops")).persist()
        new_state = merged.agg(F.count(F.lit(1)), F.sum("hops")).first()
        reach.unpersist()
        reach = merged
        if tuple(new_state) == tuple(state):
            break
        state = new_state
    return reach.select("source", "target", F.col("hops").cast("int"))
