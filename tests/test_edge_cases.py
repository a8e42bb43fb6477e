"""Edge cases of the checks, parsers, ids and samples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logmend.functions.ids import format_case_id
from logmend.functions.timefmt import parse_ts_lenient, parse_ts_strict
from logmend.operators import checks, repair, sampling
from logmend.schema import ORDER_EVENTS_SCHEMA

D = dt.datetime
AS_OF = D(2026, 1, 1)


def _log(spark, rows):
    full = [(r + (None,) * (10 - len(r))) for r in rows]
    return spark.createDataFrame(full, ORDER_EVENTS_SCHEMA)


def _suite(df):
    return {r["check_name"]: r for r in checks.run_quality_checks(df, AS_OF).collect()}


def test_empty_log(spark):
    out = _suite(_log(spark, []))
    for name in ["CHECK 1 - Missing Timestamps", "CHECK 2 - Future Timestamps",
                 "CHECK 3 - Duplicate Events", "CHECK 4 - Null Resources"]:
        assert (out[name]["issue_count"], out[name]["result"]) == (0, "PASS")
    score = out["CHECK 5 - Overall Quality Score"]
    assert score["quality_score_pct"] is None and score["result"] == "FAIL"


def test_time_equal_to_cutoff_is_valid(spark):
    log = _log(spark, [(1, "A", "x", AS_OF, "r")])
    assert _suite(log)["CHECK 2 - Future Timestamps"]["issue_count"] == 0
    assert repair.null_future_timestamps(log, AS_OF).first()["timestamp"] == AS_OF


def test_three_rows_one_key_and_null_times(spark):
    log = _log(spark, [(1, "A", "x", D(2025, 1, 1), "r"), (2, "A", "x", D(2025, 1, 1), "r"),
                       (3, "A", "x", D(2025, 1, 1), "r"), (4, "B", "y", None, "r"),
                       (5, "B", "y", None, "r")])
    assert _suite(log)["CHECK 3 - Duplicate Events"]["issue_count"] == 2
    kept = repair.dedupe_events(log).collect()
    assert sorted(r["event_id"] for r in kept) == [1, 4]


def test_score_counts_null_cells(spark):
    log = _log(spark, [(1, "A", "x", None, None)])
    assert _suite(log)["CHECK 5 - Overall Quality Score"]["quality_score_pct"] == -100.0


@pytest.mark.parametrize("nulls,score,result", [(3, 100.0, "PASS"), (4, 99.99, "FAIL")])
def test_score_rounding(spark, nulls, score, result):
    log = spark.range(78968).select(
        F.col("id").alias("event_id"), F.lit("A").alias("case_id"),
        F.col("id").cast("string").alias("activity"),
        F.when(F.col("id") < nulls, F.lit(None)).otherwise(F.lit(D(2025, 1, 1)))
        .cast("timestamp_ntz").alias("timestamp"),
        F.lit("r").alias("resource"))
    row = checks.check_quality_score(log).first()
    assert (row["quality_score_pct"], row["result"]) == (score, result)


def test_null_activity_keeps_null_resource(spark):
    log = _log(spark, [(1, "A", None, D(2025, 1, 1), None), (2, "A", "x", D(2025, 1, 1), "r")])
    got = {r["event_id"]: r["resource"] for r in repair.impute_resources(log).collect()}
    assert got == {1: None, 2: "r"}


def test_null_case_is_never_filled(spark):
    log = _log(spark, [(1, None, "x", D(2025, 1, 1), "r"), (2, None, "y", None, "r"),
                       (3, None, "z", D(2027, 6, 1), "r")])
    got = {r["event_id"]: r["timestamp"] for r in repair.repair_timestamps(log, AS_OF).collect()}
    assert got == {1: D(2025, 1, 1), 2: None, 3: None}


def test_parsers(spark):
    df = spark.createDataFrame([("not a date",), ("2025-02-30 10:00:00",),
                                ("2025-01-01 10:00:00.5",), (" 2025-01-01 10:00:00",)], "t string")
    got = [r[0] for r in df.select(parse_ts_lenient(F.col("t"))).collect()]
    assert got == [None, None, D(2025, 1, 1, 10, 0, 0, 500000), None]
    with pytest.raises(Exception, match="malformed timestamp text"):
        df.select(parse_ts_strict(F.col("t"))).collect()


def test_case_id_widens(spark):
    df = spark.createDataFrame([(0,), (123455,), (None,)], "k bigint")
    got = [r[0] for r in df.select(format_case_id(F.col("k"))).collect()]
    assert got == ["ORD-00001", "ORD-123456", None]


def test_exact_sample_size_halves_to_even(spark):
    assert sampling.sample_size(0.005, 10100) == 50
    log = spark.range(10100).withColumnRenamed("id", "event_id")
    assert sampling.sample_rows_exact(log, 0.005, seed=3).count() == 50


def test_custom_check_with_unknown_column_errors(spark):
    log = _log(spark, [(1, "A", "x", D(2025, 1, 1), "r")])
    rules = [("bad", "SELECT count(*) AS issue_count, 'PASS' AS result FROM event_log "
                     "WHERE priority = 'HIGH'"),
             ("ok", "SELECT count(*) AS issue_count, 'PASS' AS result FROM event_log"),
             ("no vote", "SELECT region, count(*) AS n FROM event_log GROUP BY region")]
    out = {r["check_name"]: (r["issue_count"], r["result"])
           for r in checks.run_custom_checks(spark, log, rules).collect()}
    assert out == {"bad": (None, "ERROR"), "ok": (1, "PASS"), "no vote": (None, None)}
    verdict = checks.quality_verdict(checks.run_custom_checks(spark, log, rules)).first()
    assert (verdict["checks_voting"], verdict["checks_failed"], verdict["verdict"]) == \
        (2, 1, "FAIL")
    with pytest.raises(checks.QualityCheckFailed):
        checks.require_pass(checks.quality_verdict(checks.run_custom_checks(spark, log, rules)))
