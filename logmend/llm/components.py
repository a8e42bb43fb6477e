"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Add the least node that each row's ``node`` is linked to."""
    return links.join(links.groupBy("node").agg(F.min("other").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type; their order and repeats do
    not matter and links with a NULL end are ignored.  Returns ``node`` and
    ``component``; nodes without a link to another node are left out.

    Each round first links the larger neighbours of every node to the least
    node around it, then the smaller ones.  The number of rounds grows with the
    logarithm of the longest chain.  A round writes at most one row per link to
    the shared work folder, so a lost executor repeats one round only, and the
    least neighbour comes from a combined aggregate, so the links of a hub are
    never gathered in one task.
    """
    a, b = links.columns
    links = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    before = None
    while True:
        turned = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        large = (_with_least(links.unionByName(turned)).where("other > node")
                 .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
                 .distinct())
        small = _with_least(large)
        links = materialize(
            small.select("node", F.col("least").alias("other")).unionByName(
                small.where("other > least")
                .select(F.col("other").alias("node"), F.col("least").alias("other"))).distinct(),
            "links")
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        before = state
