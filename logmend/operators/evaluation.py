"""Measure a repair against ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.functions.timefmt import format_ts_seconds


def repair_accuracy(clean: DataFrame, dirty: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per fault label, how many dirty rows the repair dropped, restored or got wrong.

    ``dirty`` comes from ``clean`` by :func:`logmend.operators.faults.inject_issues`,
    so a dirty row's origin is the clean rows with ``event_id = floor(id / 2)``.
    ``repaired`` has text timestamps (``yyyy-MM-dd HH:mm:ss``).  A dirty row is
    *dropped* if its id is absent from ``repaired``, *restored* if some
    repaired row with its id equals some origin row in activity, resource and
    time (to the second), and *wrong* otherwise.  For duplicate copies,
    dropped is the success.  Every step is a join on the event id.
    """
    origin = clean.select(
        F.col("event_id").alias("_origin_id"), F.col("activity").alias("_o_activity"),
        F.col("resource").alias("_o_resource"),
        format_ts_seconds(F.col("timestamp")).alias("_o_ts"),
    )
    rep = repaired.select(
        "event_id", F.col("activity").alias("_r_activity"),
        F.col("resource").alias("_r_resource"), F.col("timestamp").alias("_r_ts"),
    ).withColumn("_origin_id", F.shiftright(F.col("event_id"), 1))
    same = (rep["_r_activity"].eqNullSafe(origin["_o_activity"])
            & rep["_r_resource"].eqNullSafe(origin["_o_resource"])
            & rep["_r_ts"].eqNullSafe(origin["_o_ts"]))
    restored_ids = rep.join(origin, "_origin_id").where(same) \
        .select(F.col("event_id").alias("_rid")).distinct().withColumn("_restored", F.lit(True))
    present_ids = repaired.select(F.col("event_id").alias("_pid")).distinct() \
        .withColumn("_present", F.lit(True))
    flagged = (
        dirty.select("event_id", "issue_type")
        .join(present_ids, F.col("event_id") == F.col("_pid"), "left")
        .join(restored_ids, F.col("event_id") == F.col("_rid"), "left")
    )
    present = F.coalesce(F.col("_present"), F.lit(False))
    restored = F.coalesce(F.col("_restored"), F.lit(False))
    counts = flagged.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~present).alias("dropped"),
        F.count_if(present & restored).alias("restored"),
    )
    return counts.withColumn("wrong", F.col("rows") - F.col("dropped") - F.col("restored"))
