"""Samples and labelled faults drawn from ``order_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmend.operators import faults, metrics, sampling
from logmend.plans.common import write_output
from logmend.session import fresh_dir
from logmend.sources.tables import order_cases, order_events

_SAMPLE_COLUMNS = ["event_id", "case_id", "activity", "timestamp", "resource", "issue_type"]

# draw(seed, key) in SQL: the first 32 bits of MD5("seed:key") scaled to [0, 1).
DRAW_SQL = "(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def _draw_sql(seed: int, key: str) -> str:
    return DRAW_SQL.format(seed=seed, key=key)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_events(spark, tables_dir).select(*_SAMPLE_COLUMNS)


def sample_rows_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly round(2% of rows), the rows first by draw(1, event_id), then event_id."""
    return sampling.sample_rows_exact(_log(spark, tables_dir), frac=0.02, seed=1)


SAMPLE_ROWS_EXACT_SQL = f"""
WITH n AS (SELECT round_even(0.02 * count(*), 0) AS k FROM order_events)
SELECT event_id, case_id, activity, "timestamp", resource, issue_type FROM (
  SELECT *, row_number() OVER (ORDER BY {_draw_sql(1, 'event_id')}, event_id) AS rn FROM order_events)
WHERE rn <= (SELECT k FROM n)
"""


def sample_rows_bernoulli(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row kept independently with probability 2%."""
    log = order_events(spark, tables_dir).select("event_id", "case_id", "activity",
                                                 "timestamp", "channel")
    return sampling.sample_rows_bernoulli(log, frac=0.02)


def sample_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events of exactly round(1% of cases), chosen by draw(2, case_id)."""
    return sampling.sample_cases(_log(spark, tables_dir), frac=0.01, seed=2)


SAMPLE_CASES_SQL = f"""
WITH c AS (SELECT DISTINCT case_id FROM order_events WHERE case_id IS NOT NULL),
k AS (SELECT round_even(0.01 * count(*), 0) AS k FROM c),
chosen AS (SELECT case_id FROM (
  SELECT case_id, row_number() OVER (ORDER BY {_draw_sql(2, 'case_id')}, case_id) AS rn FROM c)
  WHERE rn <= (SELECT k FROM k))
SELECT event_id, case_id, activity, "timestamp", resource, issue_type FROM order_events
WHERE case_id IN (SELECT case_id FROM chosen)
"""


def inject_missing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.inject_missing_timestamps(_log(spark, tables_dir), frac=0.02, seed=1)


INJECT_MISSING_TIMESTAMPS_SQL = f"""
SELECT event_id, case_id, activity,
       CASE WHEN {_draw_sql(1, 'event_id')} < 0.02 THEN NULL ELSE "timestamp" END AS "timestamp",
       resource,
       CASE WHEN {_draw_sql(1, 'event_id')} < 0.02 THEN 'MISSING_TIMESTAMP' ELSE issue_type END AS issue_type
FROM order_events
"""


def inject_duplicate_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.inject_duplicate_cases(_log(spark, tables_dir), frac=0.01, seed=2)


INJECT_DUPLICATE_CASES_SQL = f"""
SELECT 2 * event_id AS event_id, case_id, activity, "timestamp", resource, issue_type FROM order_events
UNION ALL
SELECT 2 * event_id + 1, case_id, activity, "timestamp", resource, 'DUPLICATE_EVENT' FROM order_events
WHERE case_id IS NOT NULL AND {_draw_sql(2, 'case_id')} < 0.01
"""


def inject_wrong_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.inject_wrong_activity(_log(spark, tables_dir), src="Picking", dst="Dispatch",
                                        frac=0.005, seed=3)


INJECT_WRONG_ACTIVITY_SQL = f"""
SELECT event_id, case_id,
       CASE WHEN activity = 'Picking' AND {_draw_sql(3, 'event_id')} < 0.005 THEN 'Dispatch' ELSE activity END AS activity,
       "timestamp", resource,
       CASE WHEN activity = 'Picking' AND {_draw_sql(3, 'event_id')} < 0.005 THEN 'WRONG_SEQUENCE' ELSE issue_type END AS issue_type
FROM order_events
"""


def inject_null_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.inject_null_resources(_log(spark, tables_dir), frac=0.015, seed=4)


INJECT_NULL_RESOURCES_SQL = f"""
SELECT event_id, case_id, activity, "timestamp",
       CASE WHEN {_draw_sql(4, 'event_id')} < 0.015 THEN NULL ELSE resource END AS resource,
       CASE WHEN {_draw_sql(4, 'event_id')} < 0.015 THEN 'NULL_RESOURCE' ELSE issue_type END AS issue_type
FROM order_events
"""


def inject_future_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.inject_future_timestamps(_log(spark, tables_dir), frac=0.003, seed=5)


INJECT_FUTURE_TIMESTAMPS_SQL = f"""
SELECT event_id, case_id, activity,
       CASE WHEN {_draw_sql(5, 'event_id')} < 0.003 THEN TIMESTAMP '2027-06-01 00:00:00' ELSE "timestamp" END AS "timestamp",
       resource,
       CASE WHEN {_draw_sql(5, 'event_id')} < 0.003 THEN 'FUTURE_TIMESTAMP' ELSE issue_type END AS issue_type
FROM order_events
"""


def filter_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose case appears in ``order_cases`` (a semi join)."""
    log = order_events(spark, tables_dir).select("event_id", "case_id", "activity", "timestamp",
                                                 "resource", "channel")
    return sampling.filter_cases(log, order_cases(spark, tables_dir).select("case_id"))


FILTER_CASES_SQL = """
SELECT event_id, case_id, activity, "timestamp", resource, channel FROM order_events
WHERE case_id IN (SELECT case_id FROM order_cases WHERE case_id IS NOT NULL)
"""


def write_dirty_log(clean: DataFrame, **options) -> DataFrame:
    """Inject labelled faults into a clean log and return the dirty log as written.

    Writes it as ``log`` and its rows per fault label as ``labels``; ``options`` go to
    the injection.
    """
    out = fresh_dir(clean.sparkSession, "inject_issues")
    dirty = write_output(faults.inject_issues(clean, **options), out, "log")
    write_output(metrics.issue_type_counts(dirty), out, "labels")
    return dirty
