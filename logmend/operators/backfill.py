"""Completing an event log from the exports of the systems that recorded it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmend.operators.repair import as_of_literal, is_valid_time

# Texts that exporting systems write for a missing value.
MISSING_TEXTS = ("NA", "NULL")
EVENT_COLUMNS = ["event_id", "case_id", "activity", "timestamp", "resource", "channel", "region"]


def backfill_from_exports(log: DataFrame, exports: DataFrame, as_of=None) -> DataFrame:
    """Fill missing times and resources with exported ones, and add events the log lacks.

    ``exports`` has ``file_name`` and ``line_no`` beside the event columns; its texts ``NA`` and
    ``NULL`` count as missing.  The exported event of a case and activity is the row with the
    earliest valid time.  An event whose time is not valid or whose resource is NULL takes the
    exported value; without one it stays as read.  Replays of an event count once.

    ``source`` is ``FILLED`` where a value changed, ``ADDED`` for events that only the exports
    have (they have no ``event_id``), else ``LOG``.  Only events with a gap meet the exports.
    """
    cutoff = as_of_literal(as_of)
    valid = is_valid_time(F.col("timestamp"), cutoff)
    texts = ["case_id", "activity", "resource", "channel", "region"]
    known = exports.withColumns(
        {c: F.when(~F.col(c).isin(*MISSING_TEXTS), F.col(c)) for c in texts})
    exported = (
        known.where(valid & F.col("case_id").isNotNull() & F.col("activity").isNotNull())
        .groupBy("case_id", "activity")
        .agg(F.min(F.struct("timestamp", "file_name", "line_no", "resource", "channel", "region"))
             .alias("export")))

    events = log.select(*EVENT_COLUMNS).distinct()
    gap = F.coalesce(~valid, F.lit(True)) | F.col("resource").isNull()
    matched = events.where(gap).join(exported, ["case_id", "activity"], "left")
    time = F.when(valid, F.col("timestamp")).otherwise(
        F.coalesce("export.timestamp", "timestamp"))
    resource = F.coalesce("resource", "export.resource")
    changed = ~time.eqNullSafe(F.col("timestamp")) | ~resource.eqNullSafe(F.col("resource"))
    filled = matched.select(
        "event_id", "case_id", "activity", time.alias("timestamp"), resource.alias("resource"),
        "channel", "region", F.when(changed, "FILLED").otherwise("LOG").alias("source"))
    added = exported.join(log.select("case_id", "activity").distinct(),
                          ["case_id", "activity"], "left_anti").select(
        F.lit(None).cast("long").alias("event_id"), "case_id", "activity", "export.timestamp",
        "export.resource", "export.channel", "export.region", F.lit("ADDED").alias("source"))
    whole = events.where(~gap).withColumn("source", F.lit("LOG"))
    return whole.unionByName(filled).unionByName(added)
