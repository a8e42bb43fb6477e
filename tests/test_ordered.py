"""Chunked per-case ordering against plain per-case windows (brute force)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from logmend.functions.timefmt import epoch_micros
from logmend.operators import ordered

D = dt.datetime


def _log(spark):
    # One large case, a few small ones, a NULL case, NULL and repeated times.
    rows = []
    for i in range(300):
        ts = None if i % 17 == 0 else D(2025, 1, 1) + dt.timedelta(minutes=(i * 7) % 200)
        rows.append((i, "BIG", f"a{i % 5}", ts))
    for i in range(300, 330):
        rows.append((i, f"C{i % 4}", f"a{i % 3}", D(2025, 2, 1) + dt.timedelta(hours=i % 6)))
    rows += [(400, None, "x", D(2025, 3, 1)), (401, None, "y", None)]
    return spark.createDataFrame(rows, "event_id bigint, case_id string, activity string, "
                                       "timestamp timestamp_ntz")


def test_chunks_are_used(spark):
    log = _log(spark)
    chunked = ordered.assign_chunks(log, "case_id", epoch_micros(F.col("timestamp")), max_rows=40)
    assert chunked.where(F.col("case_id") == "BIG").select("_chunk").distinct().count() > 3


def test_sequence_number_matches_window(spark):
    log = _log(spark)
    order = [F.col("timestamp").asc_nulls_last(), F.col("event_id").asc()]
    got = ordered.sequence_number(log, "case_id", order, epoch_micros(F.col("timestamp")),
                                  max_rows=40)
    want = log.withColumn("event_seq", F.row_number().over(
        Window.partitionBy("case_id").orderBy(*order)))
    assert sorted(got.select("event_id", "event_seq").collect()) == \
        sorted(want.select("event_id", "event_seq").collect())


def test_next_matches_lead(spark):
    log = _log(spark).where(F.col("timestamp").isNotNull() & F.col("case_id").isNotNull())
    order = [F.col("timestamp"), F.col("event_id")]
    got = ordered.with_next(log, "case_id", order, epoch_micros(F.col("timestamp")),
                            ["activity", "event_id"], max_rows=40)
    w = Window.partitionBy("case_id").orderBy(*order)
    want = log.withColumn("next_activity", F.lead("activity").over(w)) \
        .withColumn("next_event_id", F.lead("event_id").over(w))
    cols = ["event_id", "next_activity", "next_event_id"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_fill_matches_forward_then_backward(spark):
    log = _log(spark)
    got = ordered.fill_forward_backward(log, "case_id", [F.col("event_id")], F.col("event_id"),
                                        "timestamp", max_rows=40)
    w = Window.partitionBy("case_id").orderBy("event_id")
    prev = F.last("timestamp", True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first("timestamp", True).over(w.rowsBetween(0, Window.unboundedFollowing))
    want = log.withColumn("timestamp", F.when(F.col("case_id").isNotNull(),
                                              F.coalesce("timestamp", prev, nxt))
                          .otherwise(F.col("timestamp")))
    cols = ["event_id", "timestamp"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_one_time_for_most_of_a_case_is_split_by_event_id(spark):
    rows = [(i, "BIG", "a", None if i % 3 == 0 else D(2025, 1, 1 + (i % 50 == 1))) for i in range(900)]
    log = spark.createDataFrame(rows, "event_id bigint, case_id string, activity string, "
                                      "timestamp timestamp_ntz")
    keys = [epoch_micros(F.col("timestamp")), F.col("event_id")]
    sizes = ordered.assign_chunks(log, "case_id", keys, max_rows=60).groupBy("_chunk").count()
    assert max(r["count"] for r in sizes.collect()) <= 120  # 588 rows share a time, 300 have none
    order = [F.col("timestamp").asc_nulls_last(), F.col("event_id").asc()]
    got = ordered.sequence_number(log, "case_id", order, keys, max_rows=60)
    want = log.withColumn("event_seq", F.row_number().over(
        Window.partitionBy("case_id").orderBy(*order)))
    assert sorted(got.select("event_id", "event_seq").collect()) == \
        sorted(want.select("event_id", "event_seq").collect())
