"""The repair, checks and reports on the hand-worked dirty log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logmend.operators import checks, metrics, repair
from tests.fixture_log import AS_OF, CLEANED, dirty_log


def _checks_map(df):
    return {r["check_name"]: (r["issue_count"], r["quality_score_pct"], r["result"])
            for r in df.collect()}


def test_clean_event_log_rows(spark):
    out = repair.clean_event_log(dirty_log(spark), AS_OF).collect()
    got = {r["event_id"]: (r["timestamp"], r["resource"]) for r in out}
    assert got == CLEANED


def test_checks_before_and_after(spark):
    dirty = dirty_log(spark)
    before = _checks_map(checks.run_quality_checks(dirty, AS_OF))
    assert before["CHECK 1 - Missing Timestamps"] == (3, None, "FAIL")
    assert before["CHECK 2 - Future Timestamps"] == (2, None, "FAIL")
    assert before["CHECK 3 - Duplicate Events"] == (1, None, "FAIL")
    assert before["CHECK 4 - Null Resources"] == (4, None, "FAIL")
    assert before["CHECK 5 - Overall Quality Score"] == (None, 61.11, "FAIL")
    cleaned = repair.cleaned_with_times(dirty, AS_OF)
    after = _checks_map(checks.run_quality_checks(cleaned, AS_OF))
    assert after["CHECK 1 - Missing Timestamps"][0] == 1
    assert after["CHECK 2 - Future Timestamps"][0] == 0
    assert after["CHECK 3 - Duplicate Events"][0] == 1
    assert after["CHECK 4 - Null Resources"][0] == 0
    assert after["CHECK 5 - Overall Quality Score"][1] == 94.12
    twice = repair.cleaned_with_times(cleaned, AS_OF)
    again = _checks_map(checks.run_quality_checks(twice, AS_OF))
    assert twice.count() == 16
    assert again["CHECK 3 - Duplicate Events"][0] == 0
    assert again["CHECK 5 - Overall Quality Score"][1] == 93.75


def test_single_checks_agree_with_suite(spark):
    dirty = dirty_log(spark)
    assert checks.check_missing_timestamps(dirty).first()["issue_count"] == 3
    assert checks.check_future_timestamps(dirty, AS_OF).first()["issue_count"] == 2
    assert checks.check_duplicate_events(dirty).first()["issue_count"] == 1
    assert checks.check_null_resources(dirty).first()["issue_count"] == 4
    assert checks.check_quality_score(dirty).first()["quality_score_pct"] == 61.11


def test_reports_on_cleaned_fixture(spark):
    cleaned = repair.cleaned_with_times(dirty_log(spark), AS_OF)
    avg = metrics.avg_cycle_time(cleaned).first()
    assert avg["avg_cycle_hours"] == pytest.approx(0.5)
    pm = metrics.process_map(cleaned).collect()
    assert len(pm) == 8
    assert sum(r["transitions"] for r in pm) == 9
    edge = [r for r in pm if r["source"] == "Order Placed" and r["target"] == "Picking"]
    assert edge and edge[0]["transitions"] == 2
    summary = {r["channel"]: (r["total_orders"], r["total_events"], r["avg_events_per_order"])
               for r in metrics.channel_summary(cleaned).collect()}
    assert summary == {"Online": (6, 14, 2.3), "ClickCollect": (1, 2, 2.0),
                       "Marketplace": (1, 1, 1.0)}
    assert repair.flagged_records(dirty_log(spark)).count() == 11


def test_clean_until_stable_reaches_fixed_point(spark):
    out = repair.clean_until_stable(dirty_log(spark), AS_OF).collect()
    assert len(out) == 16
    assert {r["rounds"] for r in out} == {3}


def test_clean_accepts_unlabelled_log(spark):
    log = dirty_log(spark).drop("issue_type", "loaded_at", "note")
    assert repair.clean_event_log(log, AS_OF).count() == 17


def test_ordered_fill_takes_previous_event(spark):
    from logmend.operators import ordered

    filled = ordered.fill_forward_backward(
        dirty_log(spark), "case_id", [F.col("event_id")], F.col("event_id"), "timestamp")
    got = {r["event_id"]: r["timestamp"] for r in filled.collect()}
    assert str(got[2]) == "2025-01-01 10:00:00"
    assert got[13] is None
