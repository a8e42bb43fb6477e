"""Repair of a dirty event log.

The repair rules, applied in this order by :func:`clean_event_log`:

1. A time is *valid* if it is not NULL and not after the cutoff ``as_of``.
   Every missing or future time becomes the latest valid time of its case
   (rows without a ``case_id`` are never filled).  Sorting a case and filling
   forward then backward lands on exactly this value, so the whole repair is
   one per-case aggregate instead of two sorts and two fills.
2. Rows equal in ``(case_id, activity, repaired time)`` collapse to one: the
   row with the earliest *original* time (NULLs last), then the smallest
   ``event_id``.  NULLs in the key equal each other.
3. Each NULL resource gets its activity's commonest resource over the kept
   rows (ties to the smallest value), or ``Unknown`` if the activity never
   has one.  A NULL activity keeps a NULL resource.

Scale notes.  The per-case latest time is a partial (map-side) aggregate, so
a case holding a large share of all rows costs no more than any other.  Only
the rows that need a new time - a small fraction - are joined to it; valid
rows pass straight through.  Deduplication shuffles the rows by case and sorts
them there; if a case may be large, it shuffles by the whole key, which spreads
the case by its times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.functions.timefmt import format_ts_seconds, ntz_literal, truncate_to_second
from logmend.operators.lookup import lookup_join
from logmend.operators.ordered import DEFAULT_MAX_CASE_ROWS, case_sizes, deal_rows
from logmend.schema import UNKNOWN_RESOURCE
from logmend.session import materialize

DEDUPE_KEY = ["case_id", "activity", "timestamp"]

# Columns the cleaned log is made of.
_CLEAN_INPUT = ["event_id", "case_id", "activity", "timestamp", "resource", "channel", "region"]


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """The cutoff as a zone-less timestamp literal, fixed once per call."""
    if as_of is None:
        as_of = dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return ntz_literal(as_of)


def valid_time(ts: Column, as_of: Column) -> Column:
    """``ts`` if it is not after the cutoff, else NULL."""
    return F.when(ts <= as_of, ts)


def is_valid_time(ts: Column, as_of: Column) -> Column:
    """Not NULL and not after the cutoff, written so the Parquet reader can use it."""
    return ts.isNotNull() & (ts <= as_of)


def flagged_records(log: DataFrame) -> DataFrame:
    """Audit table: every labelled row with its values as read.

    It reports labels only; an unlabelled faulty row is not detected here.
    """
    return log.where(F.col("issue_type").isNotNull())


def null_future_timestamps(log: DataFrame, as_of=None) -> DataFrame:
    """Blank every timestamp strictly after the cutoff; one equal to it stays."""
    cutoff = as_of_literal(as_of)
    return log.withColumn("timestamp", valid_time(F.col("timestamp"), cutoff))


def _fill_from_case_max(log: DataFrame, keep: Column, candidate: Column,
                        target: str, keep_present: Column | None = None) -> DataFrame:
    """Set ``target`` to ``keep`` where it is not NULL, else to the maximum
    ``candidate`` of the row's case.

    Only rows with a NULL ``keep`` and a case meet the per-case aggregate; the
    rest never leave their partition for this step.  ``keep_present`` is
    ``keep IS NOT NULL`` in a form the Parquet reader can push down.
    """
    present = keep_present if keep_present is not None else keep.isNotNull()
    with_keep = log.withColumn("_keep", keep)
    case_max = (
        log.where(F.col("case_id").isNotNull() & present)
        .select("case_id", candidate.alias("_candidate"))
        .groupBy("case_id")
        .agg(F.max("_candidate").alias("_case_max"))
    )
    direct = (
        log.where(present | F.col("case_id").isNull())
        .withColumn("_keep", keep)
        .withColumn(target, F.col("_keep"))
    )
    needs = log.where(~present & F.col("case_id").isNotNull()).withColumn("_keep", keep)
    filled = (
        needs.join(case_max, on="case_id", how="left")
        .withColumn(target, F.col("_case_max"))
        .drop("_case_max")
    )
    out_cols = [c for c in with_keep.columns if c != "_keep"]
    if target not in out_cols:
        out_cols.append(target)
    return direct.select(*out_cols).unionByName(filled.select(*out_cols))


def fill_missing_timestamps(log: DataFrame, order_by: str | None = None) -> DataFrame:
    """Fill a NULL timestamp with the latest timestamp of its case.

    This is what sorting a case by time (NULLs last) and filling forward then
    backward computes: every gap lands on the case's latest time.  Future
    values count as recorded times here.  A row without a ``case_id`` and a
    case with no timestamp at all keep their NULLs.

    With ``order_by`` (a column such as ``event_id``) a gap instead takes the
    previous recorded time of its case in that order, else the next one.
    """
    ts = F.col("timestamp")
    if order_by is not None:
        from logmend.operators.ordered import fill_forward_backward

        return fill_forward_backward(log, "case_id", [F.col(order_by)], F.col(order_by),
                                     "timestamp")
    return _fill_from_case_max(log, ts, ts, "timestamp")


def repair_timestamps(log: DataFrame, as_of=None, target: str = "timestamp") -> DataFrame:
    """Repair missing and future times together.

    Each time becomes the row's own valid time, else the latest valid time of
    its case, else NULL.  Afterwards no time is after ``as_of``.  With
    ``target`` other than ``timestamp`` the original column is kept.
    """
    cutoff = as_of_literal(as_of)
    ts = F.col("timestamp")
    valid = valid_time(ts, cutoff)
    return _fill_from_case_max(log, valid, valid, target, is_valid_time(ts, cutoff))


def dedupe_events(log: DataFrame, key=None, order_by: list[Column] | None = None,
                  together: list[str] | None = None, rows: int = 0) -> DataFrame:
    """Keep one row per key; NULLs in the key equal each other.

    ``order_by`` lists plain columns whose smallest combination picks the row
    that stays (default: smallest ``event_id``); the other columns decide between equal ones.
    Every column of ``log`` travels through the shuffle, so project it to what is needed
    first.  Rows are sorted once, after the shuffle, and by a hash of the key first, because
    ids that begin alike are slow to compare.  ``together`` lists the columns of the key that
    decide where a row is sent, by default all of them.  ``rows``, the length of the log if it
    is known, keeps the rows of a task few enough to be sorted in memory.
    """
    key = list(key or DEDUPE_KEY)
    order = order_by or [F.col("event_id")]
    rest = [F.col(c) for c in log.columns if c not in key]
    same_key = Window.partitionBy("_key_hash", *key).orderBy(*order, *rest)
    return (deal_rows(log, together or key, rows).withColumn("_key_hash", F.xxhash64(*key))
            .withColumn("_is_first", F.lag(F.lit(True)).over(same_key).isNull())
            .where("_is_first").select(*log.columns))


def activity_resource_mode(log: DataFrame, default: str = UNKNOWN_RESOURCE) -> DataFrame:
    """Commonest non-NULL resource per activity, ties to the smallest value.

    Returns ``activity, mode_resource, n_rows``; an activity whose resources
    are all NULL gets ``default`` with ``n_rows`` 0.  The NULL activity is a
    group of its own.  Two small aggregates: pair counts (map-side combined),
    then the best pair per activity as the minimum of (-count, resource).
    """
    pairs = log.groupBy("activity", "resource").agg(F.count(F.lit(1)).alias("n"))
    best = pairs.groupBy("activity").agg(
        F.min(
            F.when(
                F.col("resource").isNotNull(),
                F.struct((-F.col("n")).alias("neg_n"), F.col("resource").alias("resource")),
            )
        ).alias("_best")
    )
    return best.select(
        "activity",
        F.coalesce(F.col("_best.resource"), F.lit(default)).alias("mode_resource"),
        F.coalesce(-F.col("_best.neg_n"), F.lit(0).cast("bigint")).alias("n_rows"),
    )


def impute_resources(log: DataFrame, modes: DataFrame | None = None,
                     default: str = UNKNOWN_RESOURCE) -> DataFrame:
    """Fill each NULL resource with its activity's commonest resource.

    ``modes`` defaults to :func:`activity_resource_mode` over ``log`` itself.
    Channel is ignored.  A NULL activity keeps a NULL resource.  The mode
    table (one row per activity) is computed once, written, counted and
    broadcast when small; activities are few, so a shuffle on ``activity``
    would put most of the log in a handful of tasks.
    """
    if modes is None:
        modes = activity_resource_mode(log.select("activity", "resource"), default)
    lookup = modes.where(F.col("activity").isNotNull()).select(
        "activity", F.col("mode_resource").alias("_mode")
    )
    joined = lookup_join(log, lookup, on="activity", how="left")
    fill = F.when(
        F.col("resource").isNull() & F.col("activity").isNotNull(),
        F.coalesce(F.col("_mode"), F.lit(default)),
    ).otherwise(F.col("resource"))
    return joined.withColumn("resource", fill).select(*log.columns)


def finalize_event_log(log: DataFrame) -> DataFrame:
    """Export shape: drop the label and load columns and render the time to the second."""
    drop = [c for c in ("issue_type", "loaded_at", "note") if c in log.columns]
    return log.drop(*drop).withColumn("timestamp", format_ts_seconds(F.col("timestamp")))


def repaired_and_deduplicated(log: DataFrame, as_of=None) -> DataFrame:
    """Rules 1 and 2: the kept rows, with the repaired time in ``timestamp``.

    The original time orders twins (earliest first, NULLs last) and is then
    dropped.
    """
    repaired = repair_timestamps(log, as_of, target="_new_ts")
    # Earliest original time first, NULLs last, then the smallest id.
    order = [F.col("timestamp").isNull(), F.col("timestamp"), F.col("event_id")]
    # Rows of one case have much in common, so together they take less room.
    rows, largest = case_sizes(log, ["case_id"])
    together = None if largest > DEFAULT_MAX_CASE_ROWS else ["case_id"]
    kept = dedupe_events(repaired, key=["case_id", "activity", "_new_ts"], order_by=order, together=together,
                         rows=rows)
    return kept.drop("timestamp").withColumnRenamed("_new_ts", "timestamp")


def clean_event_log(log: DataFrame, as_of=None, default: str = UNKNOWN_RESOURCE) -> DataFrame:
    """The whole repair: times, then duplicates, then resources, in export shape.

    Returns ``event_id, case_id, activity, timestamp (text), resource,
    channel, region``.  Works on logs with or without ``issue_type``.
    """
    return finalize_event_log(cleaned_with_times(log, as_of, default))


def cleaned_with_times(log: DataFrame, as_of=None, default: str = UNKNOWN_RESOURCE) -> DataFrame:
    """The cleaned log with its times, to the second, as ``timestamp_ntz``."""
    # Projected first, so that only these columns travel through the shuffle.
    # The kept rows are written once, because both the modes and the result need them.
    kept = repaired_and_deduplicated(log.select(*_CLEAN_INPUT), as_of).withColumn(
        "timestamp", truncate_to_second("timestamp"))
    return impute_resources(materialize(kept, "kept-events"), default=default).select(*_CLEAN_INPUT)


def clean_until_stable(log: DataFrame, as_of=None, default: str = UNKNOWN_RESOURCE) -> DataFrame:
    """Repeat :func:`clean_event_log` on its own output until a round changes nothing.

    One pass is not idempotent: truncating times to the second can make two
    kept rows equal in ``(case_id, activity, time)``, and the next pass drops
    one.  A later round only ever removes rows (times, cases and resources are
    already repaired), so "no change" is "no row removed".  Each round writes the rows it
    keeps to the shared work folder, which cuts the lineage.  Adds ``rounds``, the number
    of rounds run.
    """
    current = cleaned_with_times(log, as_of, default)
    size = current.count()
    rounds = 1
    while True:  # every round but the last removes rows
        again = cleaned_with_times(current, as_of, default)
        rounds += 1
        new_size = again.count()
        current = again
        if new_size == size:
            break
        size = new_size
    return finalize_event_log(current).withColumn("rounds", F.lit(rounds).cast("int"))
