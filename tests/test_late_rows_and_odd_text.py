"""Rows that land late, and text that holds the characters parsing relies on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logmend.functions.timefmt import parse_ts_lenient
from logmend.operators import checks, repair
from logmend.plans import incremental, validation
from logmend.session import fresh_dir
from logmend.sources import csv_files
from tests.test_incremental_streaming import AS_OF, D, _log


def _cleaned(log):
    return sorted(repair.clean_event_log(log, AS_OF).collect())


def test_rows_that_land_later_on_a_committed_day_are_read(spark):
    log, root = _log(spark), fresh_dir(spark, "test-late")
    incremental.run_incremental(spark, log.where("event_id not in (2, 8)"), root, AS_OF)
    got = incremental.run_incremental(spark, log, root, AS_OF)
    assert sorted(got.collect()) == _cleaned(log)


def test_day_that_lands_after_a_later_day(spark):
    log, root = _log(spark), fresh_dir(spark, "test-late")
    second_day = F.to_date("loaded_at") == F.lit(dt.date(2025, 1, 2))
    incremental.run_incremental(spark, log.where(~second_day), root, AS_OF)
    got = incremental.run_incremental(spark, log, root, AS_OF)
    assert sorted(got.collect()) == _cleaned(log)
    assert sorted(incremental.read_cleaned(spark, root).collect()) == _cleaned(log)


def test_time_followed_by_a_line_break_is_not_a_time(spark):
    texts = spark.createDataFrame([("2025-01-01 10:00:00\n",), ("2025-01-01 10:00:00",)], "t string")
    got = [r[0] for r in texts.select(parse_ts_lenient("t")).collect()]
    assert got == [None, D(2025, 1, 1, 10)]


def test_line_break_in_a_value_survives_csv(spark):
    rows = [("A", 'say "hi"\nthen go', "2025-01-01 10:00:00", "r", "c", "g")]
    log = spark.createDataFrame(
        rows, "case_id string, activity string, timestamp string, resource string, "
              "channel string, region string")
    path = fresh_dir(spark, "test-csv")
    csv_files.write_event_log_csv(log, path)
    assert csv_files.read_event_log_csv(spark, path, parse_times=False,
                                        line_breaks=True).collect() == log.collect()


def test_failing_check_leaves_the_others_alone(spark):
    rules = [("bad cast", "SELECT cast('x' AS int) AS issue_count, 'PASS' AS result"),
             ("fine", "SELECT 3L AS issue_count, 'FAIL' AS result"),
             ("no verdict", "SELECT 7L AS issue_count, cast(NULL AS string) AS result")]
    got = {r.check_name: (r.issue_count, r.result)
           for r in checks.run_custom_checks(spark, _log(spark), rules).collect()}
    assert got == {"bad cast": (None, "ERROR"), "fine": (3, "FAIL"), "no verdict": (7, None)}


def test_template_steps_may_have_gaps(spark):
    template = spark.createDataFrame(
        [("Online", 10, "Order"), ("Online", 20, "Pick")],
        "channel string, step_no int, activity string")
    log = spark.createDataFrame(
        [(1, "A", "Order", D(2025, 1, 1, 1), "Online"), (2, "A", "Pick", D(2025, 1, 1, 2), "Online"),
         (3, "B", "Pick", D(2025, 1, 1, 1), "Online"), (4, "B", "Order", D(2025, 1, 1, 2), "Online"),
         (5, "C", "Order", None, "Web")],
        "event_id long, case_id string, activity string, timestamp timestamp_ntz, channel string")
    got = {r.case_id: r.conforms for r in validation.sequence_conformance(log, template).collect()}
    assert got == {"A": True, "B": False, "C": False}
