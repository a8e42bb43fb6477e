"""Running totals inside groups that may hold most of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_ROWS = 1 << 16


def running_total(rows: DataFrame, group: str, value: Column, order: str, count: int) -> DataFrame:
    """Add ``before``: the total of ``value`` over the earlier rows of the same group.

    ``order`` names an evenly spread 64-bit hash.  Each group is dealt by it into
    pieces of about ``PIECE_ROWS`` rows, given ``count`` rows in the table, and the
    totals of the pieces are added up first, so no task sorts a whole group.
    """
    pieces = max(1, -(-count // PIECE_ROWS))
    rows = rows.withColumns({"_piece": F.pmod(F.col(order), F.lit(pieces)), "_value": value})
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_piece").agg(F.sum("_value").alias("_total")).select(
        group, "_piece", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_piece").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return rows.join(starts, [group, "_piece"]).withColumn(
        "before", F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    ).drop("_piece", "_value", "_start")
