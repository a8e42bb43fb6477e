"""Held-out accuracy of the issue detector and shape checks of physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from logmend.functions.hashing import draw
from logmend.operators import detector, repair
from logmend.plans import validation
from logmend.sources.tables import order_events
from tests.conftest import data_dir

AS_OF = "2026-01-01 00:00:00"


def test_detector_beats_majority_on_held_out_cases(spark):
    log = order_events(spark, data_dir("sf0.01")).select(
        "event_id", "case_id", "activity", "timestamp", "resource", "channel", "issue_type")
    in_train = F.coalesce(draw(99, "case_id") < 0.7, F.lit(True))
    train, test = log.where(in_train), log.where(~in_train)
    model = detector.train(detector.features(train, AS_OF))
    pred = detector.predict(detector.features(test, AS_OF), model)
    labelled = pred.where(F.col("issue_type").isNotNull())
    hits = labelled.where(F.col("predicted_issue") == F.col("issue_type")).count()
    total = labelled.count()
    # Always answering "no issue" gets none of the labelled rows right.
    assert total > 0 and hits / total > 0.8
    found = {r.issue_type: r.share for r in labelled.groupBy("issue_type").agg(
        F.avg((F.col("predicted_issue") == F.col("issue_type")).cast("int")).alias("share")).collect()}
    assert len(found) == 5 and min(found.values()) > 0.6, found
    clean_rows = pred.where(F.col("issue_type").isNull())
    assert clean_rows.where(F.col("predicted_issue") == "NONE").count() / clean_rows.count() > 0.99


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repair_plan_has_no_python_and_prunes_columns(spark):
    log = order_events(spark, data_dir("sf0.01"))
    plan = _plan(repair.clean_event_log(log, AS_OF))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan
    # The label, load time and note are never read by the repair.
    assert "note" not in plan.split("ReadSchema")[1][:400]


def test_checks_plan_is_one_scan(spark):
    plan = _plan(validation.run_quality_checks(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan
