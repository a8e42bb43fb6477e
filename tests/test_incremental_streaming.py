"""Incremental and streaming jobs end equal to their batch counterparts and
survive a restart."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logmend.operators import checks, repair
from logmend.plans import incremental
from logmend.schema import LANDING_LINES_SCHEMA, ORDER_EVENTS_SCHEMA
from logmend.session import fresh_dir
from logmend.streaming import jobs

D = dt.datetime
AS_OF = D(2026, 1, 1)


def _log(spark):
    # Made-up rows over four load days: late rows move a case's latest time,
    # a replayed row, a NULL case, a future time and NULL resources.
    rows = [
        (1, "A", "Order", D(2025, 1, 1, 10), "Web", "Online", "North", None, D(2025, 1, 1, 11)),
        (2, "A", "Pick", None, "Crew", "Online", "North", "MISSING_TIMESTAMP", D(2025, 1, 1, 12)),
        (3, "B", "Order", D(2025, 1, 1, 9), None, "Online", "South", "NULL_RESOURCE",
         D(2025, 1, 1, 13)),
        (4, "A", "Pack", D(2025, 1, 1, 15), "Crew", "Online", "North", None, D(2025, 1, 2, 1)),
        (5, "B", "Pick", D(2027, 6, 1), "Crew", "Online", "South", "FUTURE_TIMESTAMP",
         D(2025, 1, 2, 2)),
        (5, "B", "Pick", D(2027, 6, 1), "Crew", "Online", "South", "FUTURE_TIMESTAMP",
         D(2025, 1, 2, 2)),
        (6, None, "Order", None, "Web", "Online", "East", None, D(2025, 1, 3, 3)),
        (7, "A", "Pack", D(2025, 1, 1, 15), "Crew", "Online", "North", "DUPLICATE_EVENT",
         D(2025, 1, 4, 4)),
        (8, "C", "Order", D(2025, 1, 3, 8), None, "Marketplace", "West", "NULL_RESOURCE",
         D(2025, 1, 4, 5)),
    ]
    return spark.createDataFrame([r + (None,) for r in rows], ORDER_EVENTS_SCHEMA)


def test_incremental_equals_batch_and_rerun_changes_nothing(spark):
    log = _log(spark)
    root = fresh_dir(spark, "test-incremental")
    got = incremental.run_incremental(spark, log, root, AS_OF, days_per_commit=2)
    want = repair.clean_event_log(log, AS_OF)
    assert sorted(got.collect()) == sorted(want.collect())
    again = incremental.run_incremental(spark, log, root, AS_OF)
    assert sorted(again.collect()) == sorted(want.collect())
    assert spark.read.parquet(f"{root}/audit").count() == \
        log.where(F.col("issue_type").isNotNull()).count()


def test_incremental_resumes_after_a_stop(spark):
    log = _log(spark)
    root = fresh_dir(spark, "test-incremental")
    first = log.where(F.col("loaded_at") < F.lit(D(2025, 1, 3)))
    partial = incremental.run_incremental(spark, first, root, AS_OF, days_per_commit=1)
    assert sorted(partial.collect()) == sorted(repair.clean_event_log(first, AS_OF).collect())
    # A later run sees the committed days and processes only the new ones.
    got = incremental.run_incremental(spark, log, root, AS_OF, days_per_commit=1)
    assert sorted(got.collect()) == sorted(repair.clean_event_log(log, AS_OF).collect())


def test_only_touched_buckets_are_rewritten_and_a_stopped_commit_leaves_no_trace(spark, monkeypatch):
    log = _log(spark)
    root = fresh_dir(spark, "test-incremental")
    first = log.where(F.col("loaded_at") < F.lit(D(2025, 1, 3)))
    incremental.run_incremental(spark, first, root, AS_OF, days_per_commit=1, case_buckets=64)
    before = incremental.current_list(spark, root)
    assert (before["commit"], sorted(before["days"])) == (2, ["2025-01-01", "2025-01-02"])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # the buckets are written, the list is not
        m.setattr(incremental, "json", SimpleNamespace(dumps=stop, loads=json.loads))
        with pytest.raises(RuntimeError):
            incremental.run_incremental(spark, log, root, AS_OF, days_per_commit=1, case_buckets=64)
    assert incremental.current_list(spark, root) == before
    assert sorted(incremental.read_cleaned(spark, root).collect()) == \
        sorted(repair.clean_event_log(first, AS_OF).collect())

    got = incremental.run_incremental(spark, log, root, AS_OF, days_per_commit=1, case_buckets=64)
    assert sorted(got.collect()) == sorted(repair.clean_event_log(log, AS_OF).collect())
    after = incremental.current_list(spark, root)
    case_b = {r[0] for r in log.where("case_id = 'B'").selectExpr("pmod(xxhash64(case_id), 64)").collect()}
    kept = {b for b, n in after["buckets"].items() if before["buckets"].get(b) == n}
    assert kept == {b for b in before["buckets"] if int(b.split("_")[1]) in case_b} != set()


def _stage(spark, log, folder):
    days = sorted(r[0] for r in log.select(F.to_date("loaded_at")).distinct().collect())
    for i, d in enumerate(days):
        log.where(F.to_date("loaded_at") == F.lit(d)).coalesce(1).write.parquet(
            f"{folder}/part={i:04d}")


def test_stream_checks_equal_batch_checks_after_restart(spark):
    log = _log(spark)
    root = fresh_dir(spark, "test-stream")
    _stage(spark, log.where(F.col("loaded_at") < F.lit(D(2025, 1, 3))), f"{root}/feed")
    feed = jobs.read_event_feed(spark, f"{root}/feed/*")
    jobs.run_to_end(jobs.stream_quality_checks(spark, feed, f"{root}/out", f"{root}/ckpt", AS_OF))
    # More files land; the restarted query picks up only those.
    later = log.where(F.col("loaded_at") >= F.lit(D(2025, 1, 3)))
    days = sorted(r[0] for r in later.select(F.to_date("loaded_at")).distinct().collect())
    for i, d in enumerate(days):
        later.where(F.to_date("loaded_at") == F.lit(d)).coalesce(1).write.parquet(
            f"{root}/feed/part={100 + i:04d}")
    feed = jobs.read_event_feed(spark, f"{root}/feed/*")
    jobs.run_to_end(jobs.stream_quality_checks(spark, feed, f"{root}/out", f"{root}/ckpt", AS_OF))
    got = sorted(jobs.read_quality_checks(spark, f"{root}/out").collect())
    want = sorted(checks.run_quality_checks(log, AS_OF).collect())
    assert got == want


def test_hourly_windows_are_written_once_and_survive_a_restart(spark):
    log = _log(spark).unionByName(_log(spark).where("event_id = 2"))
    root = fresh_dir(spark, "test-stream")
    at = F.col("loaded_at")
    late = log.where("event_id = 1").withColumn("loaded_at", F.lit(D(2025, 1, 1, 12, 59)))
    parts = [log.where(at < F.lit(D(2025, 1, 1, 12, 30))), log.where(F.col("event_id") == 3),
             log.where(at >= F.lit(D(2025, 1, 2))), late]
    for i, part in enumerate(parts):  # one file each, with a restart after every one
        part.coalesce(1).write.parquet(f"{root}/feed/part={i}")
        feed = jobs.read_event_feed(spark, f"{root}/feed/*")
        jobs.run_to_end(jobs.stream_hourly_load_counts(
            spark, feed, f"{root}/out", f"{root}/ckpt", dt.timedelta(minutes=30)))
    want = log.groupBy(F.date_format(at, "MM-dd HH"), "channel").agg(
        F.count("*"), F.count("issue_type"), F.count_if(F.col("timestamp").isNull()))
    got = jobs.read_hourly_load_counts(spark, f"{root}/out").withColumn(
        "window_start", F.date_format("window_start", "MM-dd HH"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    closed = spark.read.parquet(f"{root}/out/closed")
    assert closed.count() == closed.select("window_start", "channel").distinct().count() > 3
    assert [r.rows for r in spark.read.parquet(f"{root}/out/late").collect()] == [1]


def test_landing_stream_parses_a_batch_once_for_both_tables(spark, monkeypatch):
    root = fresh_dir(spark, "test-landing")
    # Made-up exports: one good line and one with too few fields in each.
    header = "case_id,activity,timestamp,resource,channel,region,issue_type"
    for name in ("a.csv", "b.csv"):
        lines = [(name, 1, header), (name, 2, "A,Pick,2025-01-01 10:00:00,Crew,Online,North,"), (name, 3, "A,Pick")]
        spark.createDataFrame(lines, LANDING_LINES_SCHEMA).coalesce(1).write.parquet(f"{root}/feed/{name}")
    parsed, parse = [], jobs.landing.parse_lines
    monkeypatch.setattr(jobs.landing, "parse_lines", lambda lines: parsed.append(lines) or parse(lines))
    written, typed = [], jobs.landing.typed_rows
    monkeypatch.setattr(jobs.landing, "typed_rows",
                        lambda rows: written.append(rows.storageLevel.useMemory) or typed(rows))
    feed = jobs.read_landing_feed(spark, f"{root}/feed/*")
    jobs.run_to_end(jobs.stream_ingest_landing(spark, feed, f"{root}/out", f"{root}/ckpt"))
    assert (len(parsed), written) == (1, [True, True])
    for table, line in (("log", 2), ("quarantine", 3)):
        rows = jobs.read_ingested(spark, f"{root}/out", table).select("file_name", "line_no").collect()
        assert sorted(map(tuple, rows)) == [("a.csv", line), ("b.csv", line)]
