"""A cleaned table that is kept up to date as rows land, in order of their load days.

The table is a set of buckets and a list that says which files make up the current version:

* ``buckets/commit=N/bucket=B``: what commit N made of bucket B.  Rows whose repaired time is
  known (``fixed``) lie in buckets by month of that time and hash of the case.  Rows that take
  their case's latest valid time, which later rows can still move (``pending``), and those times
  (``latest``) lie in buckets by hash of the case alone.
* ``audit/load_date=D``: the labelled rows of a load day, as landed.
* ``lists/N``: the buckets' commits and the load days with their numbers of rows.

A commit takes new load days, oldest first, and rewrites only the buckets that their rows touch.
A case that is touched every day therefore costs its new rows and its present month, not its
whole history.  Writing the list switches readers to the new version at once.  A commit that
stops earlier leaves the old version in place and is run again on restart, into the same
folders, so nothing is lost or counted twice.  A day that has more rows than when it was committed
is taken again.

Within a bucket, one winner per ``(case_id, activity, time)`` stays: the minimum of (original
time, NULLs last; ``event_id``).  A minimum of minima is the overall minimum, so the table equals
the batch repair of every row landed so far.  Reading passes fixed rows through and adds the few
pending ones.  Resource modes depend on every kept row and are applied when reading.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions.timefmt import ntz_literal
from logmend.operators import repair
from logmend.plans.common import REPORT_AS_OF
from logmend.session import fresh_dir, path_exists
from logmend.sources.tables import order_events

logger = logging.getLogger(__name__)

ROW_COLUMNS = ["event_id", "case_id", "activity", "timestamp", "resource", "channel", "region"]
KEY = ["case_id", "activity", "new_ts"]
PART_COLUMNS = ["kind", *ROW_COLUMNS, "new_ts"]
PART_SCHEMA = ("kind string, event_id long, case_id string, activity string, timestamp timestamp_ntz, "
               "resource string, channel string, region string, new_ts timestamp_ntz")

# Buckets that the cases are dealt to; choose more for larger logs, once per table.
CASE_BUCKETS = 8
# Load days in one commit when many are waiting; each new day otherwise gets its own.
DAYS_PER_COMMIT = 31


def current_list(spark: SparkSession, root: str) -> dict:
    """The newest complete list: ``commit``, ``days`` and ``buckets``."""
    found = {"commit": 0, "days": {}, "buckets": {}}
    while path_exists(spark, f"{root}/lists/{found['commit'] + 1}/_SUCCESS"):
        found["commit"] += 1
    if found["commit"]:
        text = spark.read.text(f"{root}/lists/{found['commit']}", wholetext=True).first()[0]
        found |= json.loads(text)
    return found


def _winners(rows: DataFrame) -> DataFrame:
    """One row per key: the earliest original time, NULLs last, then the smallest id."""
    ts = F.col("timestamp")
    return repair.dedupe_events(rows.select("new_ts", *ROW_COLUMNS), KEY,
                                [ts.isNull(), ts, F.col("event_id")])


def day_parts(batch: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """The partial repair of one day's rows, as ``kind`` plus row columns."""
    cutoff = repair.as_of_literal(as_of)
    ts = F.col("timestamp")
    rows = batch.select(*ROW_COLUMNS).withColumn("_valid", repair.is_valid_time(ts, cutoff))
    fixed_rows = rows.where(F.col("_valid") | F.col("case_id").isNull()).withColumn(
        "new_ts", F.when(F.col("_valid"), ts))
    fixed = _winners(fixed_rows).withColumn("kind", F.lit("fixed"))
    pending = rows.where(~F.col("_valid") & F.col("case_id").isNotNull()) \
        .withColumn("new_ts", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("kind", F.lit("pending"))
    latest = rows.where(F.col("_valid") & F.col("case_id").isNotNull()).groupBy("case_id") \
        .agg(F.max("timestamp").alias("new_ts")).withColumn("kind", F.lit("latest"))
    cols = ["kind", *ROW_COLUMNS, "new_ts"]
    return fixed.select(*cols).unionByName(pending.select(*cols)) \
        .unionByName(latest, allowMissingColumns=True).select(*cols)


def _fold(parts: DataFrame) -> DataFrame:
    """Parts folded into the fewest rows that still give the same repair."""
    fixed = _winners(parts.where("kind = 'fixed'").drop("kind")).withColumn("kind", F.lit("fixed"))
    pending = parts.where("kind = 'pending'").select(*PART_COLUMNS).distinct()
    latest = parts.where("kind = 'latest'").groupBy("case_id").agg(
        F.max("new_ts").alias("new_ts")).withColumn("kind", F.lit("latest"))
    return fixed.select(*PART_COLUMNS).unionByName(pending).unionByName(
        latest, allowMissingColumns=True).select(*PART_COLUMNS)


def _bucket(case_buckets: int) -> F.Column:
    """Name of a part's bucket: month and case bucket for fixed rows, else case bucket."""
    case = F.pmod(F.xxhash64("case_id"), F.lit(case_buckets)).cast("string")
    month = F.coalesce(F.substring(F.col("new_ts").cast("string"), 1, 7), F.lit("untimed"))
    return F.when(F.col("kind") == "fixed", F.concat_ws("_", month, case)).otherwise(
        F.concat(F.lit("open_"), case))


def _read_buckets(spark: SparkSession, root: str, buckets: dict[str, int]) -> DataFrame:
    """The parts in ``buckets``, a map of bucket names to the commits that wrote them."""
    paths = [f"{root}/buckets/commit={n}/bucket={b}" for b, n in sorted(buckets.items())]
    if not paths:
        return spark.createDataFrame([], PART_SCHEMA)
    return spark.read.schema(PART_SCHEMA).parquet(*paths)


def commit_days(source: DataFrame, root: str, days: dict[dt.date, int], as_of=REPORT_AS_OF,
                case_buckets: int = CASE_BUCKETS) -> None:
    """Merge the rows of load days, given with their numbers of rows, into the table."""
    spark, known = source.sparkSession, current_list(source.sparkSession, root)
    number = known["commit"] + 1
    loaded = F.to_date("loaded_at")
    batch = source.where(  # the bounds reach the scan
        (F.col("loaded_at") >= ntz_literal(min(days))) &
        (F.col("loaded_at") < ntz_literal(max(days) + dt.timedelta(days=1))) &
        loaded.isin(*days))
    repair.flagged_records(batch).withColumn("load_date", loaded).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(f"{root}/audit")
    new = day_parts(batch, as_of)
    touched = {r[0] for r in new.select(_bucket(case_buckets)).distinct().collect()}
    before = _read_buckets(spark, root, {b: n for b, n in known["buckets"].items() if b in touched})
    _fold(before.unionByName(new)).withColumn("bucket", _bucket(case_buckets)).write.mode(
        "overwrite").partitionBy("bucket").parquet(f"{root}/buckets/commit={number}")
    entry = json.dumps({
        "days": known["days"] | {d.isoformat(): n for d, n in days.items()},
        "buckets": known["buckets"] | dict.fromkeys(sorted(touched), number)})
    spark.createDataFrame([(entry,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{root}/lists/{number}")
    logger.info("commit %d: load days %s to %s, %d buckets", number, min(days), max(days), len(touched))


def read_kept(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by the repair of every committed day, with repaired times.

    A fixed row always wins over a pending one with its key.  So only the pending rows are
    reduced to winners, and those whose key a fixed row has are left out.
    """
    known = current_list(spark, root)
    if not known["commit"]:
        raise FileNotFoundError(f"no committed day below {root}")
    of_kind = lambda prefix: _read_buckets(
        spark, root, {b: n for b, n in known["buckets"].items() if b.startswith("open_") == prefix})
    fixed, waiting = of_kind(False), of_kind(True)
    latest = waiting.where("kind = 'latest'").select("case_id", "new_ts")
    pending = _winners(waiting.where("kind = 'pending'").drop("new_ts", "kind").join(
        latest, "case_id", "left"))
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}")) for c in KEY]
    taken = fixed.alias("f").join(pending.select(*KEY).alias("p"), same, "left_semi").select(*KEY)
    pending = pending.alias("p").join(taken.alias("f"), same, "left_anti")
    rows = [F.col("new_ts").alias("timestamp") if c == "timestamp" else F.col(c) for c in ROW_COLUMNS]
    return fixed.select(*rows).unionByName(pending.select(*rows))


def read_cleaned(spark: SparkSession, root: str, default: str = "Unknown") -> DataFrame:
    """The cleaned table: current kept rows with resources imputed from current modes."""
    kept = read_kept(spark, root)
    return repair.finalize_event_log(repair.impute_resources(kept, default=default)).select(*ROW_COLUMNS)


def run_incremental(spark: SparkSession, source: DataFrame, root: str, as_of=REPORT_AS_OF,
                    days_per_commit: int = DAYS_PER_COMMIT, case_buckets: int = CASE_BUCKETS
                    ) -> DataFrame:
    """Commit every load day of ``source`` that is new or has grown, oldest first, to the table
    below ``root``, and return the cleaned table."""
    # The load days with their row counts: one short row per day.
    days = {r[0]: r[1] for r in source.groupBy(F.to_date("loaded_at")).count().collect()}
    done = current_list(spark, root)["days"]
    todo = sorted(d for d, n in days.items() if n > done.get(d.isoformat(), 0))
    for i in range(0, len(todo), days_per_commit):
        commit_days(source, root, {d: days[d] for d in todo[i:i + days_per_commit]}, as_of, case_buckets)
    return read_cleaned(spark, root)


def incremental_clean_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land ``order_events`` in order of ``loaded_at`` in a fresh cleaned table."""
    root = fresh_dir(spark, "incremental_clean_merge")
    return run_incremental(spark, order_events(spark, tables_dir), root)
