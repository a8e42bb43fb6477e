"""Order reports, restored names, change log, exports and publishing on hand-worked rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from logmend.operators import backfill, changes, late_orders, orders
from logmend.schema import ORDER_CASES_SCHEMA, ORDER_EVENTS_SCHEMA, PROCESS_STEPS_SCHEMA
from logmend.sources.published import current_version, publish, read_published
from tests.fixture_log import AS_OF, dirty_log

D = dt.datetime
STEPS = [("Online", 1, "Place", "Web", 1, 5), ("Online", 2, "Pick", "Crew", 10, 30),
         ("Online", 3, "Pack", "Crew", 5, 10), ("Online", 4, "Ship", "Courier", 0, 0),
         ("Store", 1, "Place", "Till", 1, 5), ("Store", 2, "Pick", "Clerk", 2, 4)]


@pytest.fixture(scope="module")
def template(spark):
    return spark.createDataFrame(STEPS, PROCESS_STEPS_SCHEMA)


def events(spark, rows):
    """Events from (event_id, case_id, activity, time, resource, channel)."""
    return spark.createDataFrame(
        [(i, c, a, t, r, ch, "North", None, D(2025, 1, 1), None) for i, c, a, t, r, ch in rows],
        ORDER_EVENTS_SCHEMA)


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns or df.columns).collect()}


def test_change_log_names_what_stayed_in_place_of_removed_events(spark):
    log = dirty_log(spark)
    found = changes.repair_changes(log.unionByName(log.where("event_id = 9")), AS_OF)
    assert rows(found, "event_id", "change", "old_value", "new_value") == {
        (2, "TIMESTAMP", None, "2025-01-01 10:30:00"),
        (5, "TIMESTAMP", "2027-06-01 00:00:00", "2025-01-02 09:00:00"),
        (6, "TIMESTAMP", None, "2025-01-02 09:00:00"),
        (7, "RESOURCE", None, "Website"), (8, "REMOVED", None, "7"),
        (9, "RESOURCE", None, "Warehouse_Staff"), (10, "RESOURCE", None, "Unknown"),
        (12, "RESOURCE", None, "Logistics"),
        (17, "TIMESTAMP", "2027-06-01 00:00:00", "2025-01-07 17:00:00")}


def test_backlog_counts_each_order_once(spark):
    log = events(spark, [
        (1, "A", "x", D(2025, 1, 1, 9), None, "Online"), (2, "A", "y", D(2025, 1, 3, 9), None, "Store"),
        (3, "B", "x", D(2025, 1, 1, 9), None, "Online"), (4, "B", "y", D(2025, 1, 1, 23), None, "Online"),
        (5, "C", "x", D(2025, 1, 3), None, "Online"), (6, "C", "y", D(2025, 1, 9), None, "Online"),
        (7, "D", "x", None, None, "Online"), (8, None, "x", D(2025, 1, 5), None, "Online")])
    day = lambda d: dt.date(2025, 1, d)
    assert rows(orders.daily_order_backlog(log)) == {
        ("Online", day(1), 2, 1, 1), ("Online", day(3), 1, 1, 1), ("Online", day(9), 0, 1, 0)}


def test_step_delays(spark, template):
    at = lambda minute, micro=0: D(2025, 1, 1, 10, minute, 0, micro)
    log = events(spark, [
        (1, "A", "Place", at(0), None, "Online"), (2, "A", "Pick", at(5), None, "Online"),
        (3, "A", "Pick", at(7), None, "Online"), (4, "A", "Pack", at(35, 1), None, "Online"),
        (5, "B", "Place", at(0), None, "Online"), (6, "B", "Pick", at(0, 9), None, "Online"),
        (7, "B", "Pack", D(2027, 6, 1), None, "Online"), (8, "B", "Ship", at(1), None, "Online"),
        (9, "C", "Pick", at(0), None, "Store"), (10, "C", "Place", at(3), None, "Store"),
        (11, None, "Place", at(0), None, "Online")])
    report = orders.step_delay_report(log.unionByName(log), template, AS_OF)
    waits = {r.step_no: (r.cases, r.late, r.early, r.avg_minutes)
             for r in report.where("channel = 'Online'").collect()}
    assert waits[1] == (2, 0, 1, pytest.approx((5 + 9 / 6e7) / 2))
    assert waits[2] == (1, 1, 0, pytest.approx(30 + 1 / 6e7, abs=1e-12))
    assert waits[3] == (0, 0, 0, None)
    assert rows(report.where("channel = 'Store'")) == {("Store", 1, "Place", "Pick", 1, 0, 1, -3.0)}


def test_order_extract_quality(spark):
    log = events(spark, [(1, "A", "x", None, None, "Store"), (2, "A", "x", None, None, "Online"),
                         (3, "C", "x", None, None, "Store")])
    order = lambda key, case, channel, region: (key, case, channel, region, D(2025, 1, 1), None)
    table = spark.createDataFrame([
        order(1, "A", "Online", "N"), order(2, "B", "Store", "N"), order(3, "A", "\t onLINE ", "N"),
        order(4, "C", None, "N"), order(5, "C", "Shop", "N"), order(6, "C", "Store", None),
        order(7, "C", "Store", "N"), order(7, "C", "Store", "N")], ORDER_CASES_SCHEMA)
    found = orders.case_table_quality(table, log)
    assert rows(found, "case_key", "copies", "channel_check", "log_channel", "passed") == {
        (1, 1, "OK", "Online", True), (2, 1, "OK", None, True), (3, 1, "MISSPELT", "Online", False),
        (4, 1, "MISSING", "Store", False), (5, 1, "UNKNOWN", "Store", False),
        (6, 1, "OK", "Store", False), (7, 2, "OK", "Store", False)}


def test_backfill_from_exports(spark):
    log = events(spark, [
        (1, "A", "Place", None, "Web", "Online"), (2, "A", "Pick", D(2027, 6, 1), None, "Online"),
        (3, "A", "Pack", D(2025, 1, 2), None, "Online"), (4, "A", "Ship", None, None, "Online"),
        (5, "A", "Done", D(2025, 1, 3), "Web", "Online")])
    line = lambda n, case, activity, time, resource: ("f", n, case, activity, time, resource, "NA", "S")
    exports = spark.createDataFrame([
        line(2, "A", "Place", D(2025, 1, 5), "NULL"), line(3, "A", "Place", D(2025, 1, 4), "Till"),
        line(4, "A", "Pick", D(2025, 1, 6), "NA"), line(5, "A", "Pack", D(2025, 1, 7), "Crew"),
        line(6, "A", "Ship", D(2028, 1, 1), "Crew"), line(7, "B", "Place", D(2025, 1, 8), "Web"),
        line(8, "NA", "Place", D(2025, 1, 8), "Web"), line(9, "A", "Done", D(2025, 1, 1), "Till")],
        "file_name string, line_no long, case_id string, activity string, timestamp timestamp_ntz, "
        "resource string, channel string, region string")
    found = backfill.backfill_from_exports(log.unionByName(log), exports, AS_OF)
    assert rows(found, "event_id", "activity", "timestamp", "resource", "channel", "source") == {
        (1, "Place", D(2025, 1, 4), "Web", "Online", "FILLED"),
        (2, "Pick", D(2025, 1, 6), None, "Online", "FILLED"),
        (3, "Pack", D(2025, 1, 2), "Crew", "Online", "FILLED"),
        (4, "Ship", None, None, "Online", "LOG"), (5, "Done", D(2025, 1, 3), "Web", "Online", "LOG"),
        (None, "Place", D(2025, 1, 8), "Web", None, "ADDED")}
    assert found.count() == 6


def all_ways(observed, expected):
    """Every way to turn one sequence into the other, as lists of (preference, step)."""
    if not observed and not expected:
        return [[]]
    ways = []
    if observed and expected:
        same = observed[0] is not None and observed[0] == expected[0]
        step = (0, None) if same else (1, (observed[0], expected[0]))
        ways += [[step, *w] for w in all_ways(observed[1:], expected[1:])]
    if expected:
        ways += [[(2, expected[0]), *w] for w in all_ways(observed, expected[1:])]
    if observed:
        ways += [[(3, observed[0]), *w] for w in all_ways(observed[1:], expected)]
    return ways


def test_readers_see_whole_versions(spark, tmp_path):
    root = str(tmp_path / "mining")
    assert current_version(spark, root) is None
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "a")
    publish({"a": spark.range(1), "b": spark.range(1)}, root)
    old = read_published(spark, root, "a")
    with pytest.raises(Exception, match="stopped"):  # the second table of a version fails
        publish({"a": spark.range(5), "b": spark.range(5).selectExpr("raise_error('stopped')")}, root)
    assert read_published(spark, root, "a").count() == 1
    publish({"a": spark.range(7), "b": spark.range(7)}, root)
    assert [read_published(spark, root, t).count() for t in "ab"] == [7, 7] and old.count() == 1


def test_order_progress_uses_nothing_after_picking(spark):
    steps = [("Online", 1, "Place", "Web", 1, 10), ("Online", 2, "Pay", "Web", 1, 20),
             ("Online", 3, "Picking", "Crew", 1, 30), ("Online", 4, "Ship", "Courier", 1, 999)]
    plan = spark.createDataFrame(steps, PROCESS_STEPS_SCHEMA)
    at = lambda minute, micro=0: D(2025, 1, 1, 10, minute, 0, micro)
    log = events(spark, [
        (1, "A", "Place", at(0), None, "Online"), (2, "A", "Picking", at(15), None, "Online"),
        (3, "A", "Ship", at(45), None, "Online"), (4, "B", "Place", at(30), None, "Online"),
        (5, "B", "Pay", at(0), None, "Online"), (6, "B", "Picking", at(20), None, "Online"),
        (7, "B", "Ship", at(50, 1), None, "Online"), (8, "C", "Picking", at(0), None, "Online"),
        (9, "C", "Ship", at(1), None, "Online"), (10, "D", "Picking", at(0), None, "Online")])
    found = late_orders.order_progress(log.unionByName(log), plan, as_of=AS_OF)
    assert rows(found, "case_id", "late", "used_share") == {
        ("A", False, 0.5), ("B", True, 1.0), ("C", False, None)}
