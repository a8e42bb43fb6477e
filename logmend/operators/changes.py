"""What the repair really changed, traced row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.functions.timefmt import format_ts_seconds
from logmend.operators.repair import activity_resource_mode, impute_resources, repair_timestamps
from logmend.schema import UNKNOWN_RESOURCE
from logmend.session import materialize


def repair_changes(log: DataFrame, as_of=None, default: str = UNKNOWN_RESOURCE) -> DataFrame:
    """One row for every value that the repair changes and every event that it removes.

    Returns ``event_id, case_id, issue_type, change, old_value, new_value``.  ``change`` is
    ``TIMESTAMP`` or ``RESOURCE`` with both values as text, or ``REMOVED`` with the id of the
    event that was kept in its place.  Labels play no part; replays of an event count once.

    Each key ``(case_id, activity, repaired time)`` is reduced to its kept event and its number
    of events on the map side.  Only events of keys with several are joined to the kept one.
    """
    events = log.select("event_id", "case_id", "activity", "timestamp", "resource",
                        "issue_type").distinct()
    repaired = materialize(repair_timestamps(events, as_of, target="new_time"), "repaired")
    key = ["case_id", "activity", "new_time"]
    kept = materialize(repaired.groupBy(*key).agg(
        F.min(F.struct(F.col("timestamp").isNull().alias("untimed"), "timestamp", "event_id",
                       "resource", "issue_type")).alias("kept"),
        F.count("*").alias("events")).select(*key, "kept.*", "events"), "kept")

    modes = activity_resource_mode(kept, default)
    filled = impute_resources(kept.withColumn("old", F.col("resource")), modes, default)
    old_time, new_time = format_ts_seconds("timestamp"), format_ts_seconds("new_time")
    change = lambda name, old, new: F.struct(
        F.lit(name).alias("change"), old.alias("old_value"), new.alias("new_value"))
    changed = filled.select(
        "event_id", "case_id", "issue_type", F.explode(F.array(
            change("TIMESTAMP", old_time, new_time),
            change("RESOURCE", F.col("old"), F.col("resource")))).alias("c")
    ).select("event_id", "case_id", "issue_type", "c.*").where("not old_value <=> new_value")

    shared = kept.where("events > 1").select(
        *[F.col(c).alias(f"kept_{c}") for c in key], F.col("event_id").alias("kept_id"))
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in key])
    removed = repaired.join(shared, same_key).where("event_id <> kept_id").select(
        "event_id", "case_id", "issue_type", F.lit("REMOVED").alias("change"),
        F.lit(None).cast("string").alias("old_value"), F.col("kept_id").cast("string").alias("new_value"))
    return changed.unionByName(removed)
