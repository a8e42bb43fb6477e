"""Jobs leave all their outputs in the work folder and return the log as written."""

import os

import pytest

from logmend.plans import planning, repair, sampling
from logmend.sources.tables import order_events
from tests.conftest import data_dir


def _outputs(spark, written):
    """The tables written beside the one that ``written`` reads."""
    folder = os.path.dirname(os.path.dirname(written.inputFiles()[0].removeprefix("file://")))
    return {name: spark.read.parquet(f"{folder}/{name}") for name in os.listdir(folder)}


@pytest.fixture
def tables():
    return data_dir("sf0.001")


def test_planned_log_is_written_and_counted(spark, tables):
    log = planning.build_planned_log(spark, tables)
    outputs = _outputs(spark, log)
    totals = outputs["totals"].first()
    assert totals["events"] == log.count() > 0
    assert totals["cases"] == log.select("case_id").distinct().count()
    assert sum(r["events"] for r in outputs["channels"].collect()) == totals["events"]


def test_audit_table_is_written(spark, tables):
    audit = repair.audit_flagged_records(spark, tables)
    labelled = order_events(spark, tables).where("issue_type IS NOT NULL")
    assert _outputs(spark, audit)["audit"].count() == labelled.count() > 0


def test_dirty_log_is_written_and_counted_by_label(spark, tables):
    clean = order_events(spark, tables).select(
        "event_id", "case_id", "activity", "timestamp", "resource", "channel", "region")
    dirty = sampling.write_dirty_log(clean)
    labels = {r["issue_type"]: r["rows"] for r in _outputs(spark, dirty)["labels"].collect()}
    assert sum(labels.values()) == dirty.count() > 0
    assert labels["DUPLICATE_EVENT"] == dirty.where("issue_type = 'DUPLICATE_EVENT'").count()
