"""Repair jobs over ``order_events``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.functions.timefmt import epoch_micros, format_ts_seconds
from logmend.operators import ordered, repair
from logmend.operators.checks import quality_verdict, run_quality_checks
from logmend.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL, write_output
from logmend.session import fresh_dir, materialize, path_exists
from logmend.sources.csv_files import (has_line_breaks, read_event_log_csv,
                                         write_event_log_csv)
from logmend.sources.tables import order_events, table_path

logger = logging.getLogger(__name__)

# The cleaned log in SQL: repaired times, first twin kept, modes imputed.
CLEANED_LOG_SQL = f"""
WITH src AS (
  SELECT *, CASE WHEN "timestamp" <= {REPORT_AS_OF_SQL} THEN "timestamp" END AS valid_ts
  FROM order_events
),
case_latest AS (
  SELECT case_id, max(valid_ts) AS latest FROM src WHERE case_id IS NOT NULL GROUP BY case_id
),
repaired AS (
  SELECT s.*, CASE WHEN s.valid_ts IS NOT NULL THEN s.valid_ts
                   WHEN s.case_id IS NULL THEN NULL ELSE l.latest END AS new_ts
  FROM src s LEFT JOIN case_latest l ON s.case_id = l.case_id
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, activity, new_ts
                                 ORDER BY "timestamp" ASC NULLS LAST, event_id ASC) AS rn
    FROM repaired) WHERE rn = 1
),
modes AS (
  SELECT activity, resource AS mode_resource FROM (
    SELECT activity, resource,
           row_number() OVER (PARTITION BY activity ORDER BY count(*) DESC, resource ASC) AS r
    FROM kept WHERE resource IS NOT NULL GROUP BY activity, resource) WHERE r = 1
),
cleaned AS (
  SELECT k.event_id, k.case_id, k.activity,
         strftime(k.new_ts, '%Y-%m-%d %H:%M:%S') AS "timestamp",
         CASE WHEN k.resource IS NULL AND k.activity IS NOT NULL
              THEN coalesce(m.mode_resource, 'Unknown') ELSE k.resource END AS resource,
         k.channel, k.region
  FROM kept k LEFT JOIN modes m ON k.activity = m.activity
),
cleaned_ts AS (
  SELECT event_id, case_id, activity, CAST("timestamp" AS TIMESTAMP) AS "timestamp",
         resource, channel, region FROM cleaned
)
"""

CLEAN_EVENT_LOG_SQL = CLEANED_LOG_SQL + "SELECT * FROM cleaned"


# Cleaned logs already made in this session, by input version and cutoff.
_WRITTEN_CLEANED: dict[tuple, DataFrame] = {}


def _input_version(spark: SparkSession, table: str) -> tuple:
    """Total size, number of files and modification time of a table's file or folder.

    Two calls to the file system, however many files the table has.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = system.getContentSummary(path)
    return (table, content.getLength(), content.getFileCount(),
            system.getFileStatus(path).getModificationTime())


def cleaned_log(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The cleaned ``order_events`` with its time text read back as a timestamp.

    Reports read the cleaned log many times, so it is made once per
    session, input version (size, number of files and modification time) and
    cutoff.  The repair writes the rows it keeps to the shared work folder; later calls
    read those, with the resources found then.  A changed input table gives a new
    version and a new repair.
    """
    version = _input_version(spark, table_path(tables_dir, "order_events"))
    key = (spark.sparkContext.applicationId, version, str(as_of))
    cleaned = _WRITTEN_CLEANED.get(key)
    if cleaned is None or not all(path_exists(spark, file) for file in cleaned.inputFiles()[:1]):
        cleaned = repair.cleaned_with_times(order_events(spark, tables_dir), as_of)
        _WRITTEN_CLEANED[key] = cleaned
    return cleaned


def repair_counters(dirty: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The repair job's counters in one row.

    The per-label counts report labels, not changes made.  Deduplication is
    the only step that removes rows, so the rows removed are the rows loaded
    minus the rows of the cleaned log.
    """
    label = F.col("issue_type")
    loaded = dirty.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(label.isNotNull()).alias("rows_flagged"),
        F.count_if(label == "MISSING_TIMESTAMP").alias("missing_fixed"),
        F.count_if(label == "FUTURE_TIMESTAMP").alias("future_fixed"),
        F.count_if(label == "NULL_RESOURCE").alias("null_resources_fixed"),
        F.count_if(label == "WRONG_SEQUENCE").alias("sequence_fixed"),
    )
    saved = cleaned.select(F.count(F.lit(1))).scalar()
    return loaded.select(
        "*",
        (F.col("rows_loaded") - saved).cast("bigint").alias("duplicates_removed"),
        saved.cast("bigint").alias("rows_saved"),
    )


def run_clean_job(spark: SparkSession, dirty: DataFrame, out_dir: str,
                  as_of=REPORT_AS_OF) -> dict[str, str]:
    """The whole repair job.

    Writes the audit table of labelled rows (before any repair), then the
    cleaned log (replacing earlier output), then the repair counters, all as
    Parquet below ``out_dir``.  Returns the paths written.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("audit", "cleaned", "report")}
    labelled = "issue_type" in dirty.columns
    if labelled:
        repair.flagged_records(dirty).write.mode("overwrite").parquet(paths["audit"])
    repair.clean_event_log(dirty, as_of).write.mode("overwrite").parquet(paths["cleaned"])
    if labelled:
        written = spark.read.parquet(paths["cleaned"])
        repair_counters(dirty, written).write.mode("overwrite").parquet(paths["report"])
        logger.info("repair counters: %s", spark.read.parquet(paths["report"]).first().asDict())
    return paths


def clean_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair ``order_events``: write audit table, cleaned log and counters; return
    the cleaned log as written."""
    out = fresh_dir(spark, "clean_event_log")
    paths = run_clean_job(spark, order_events(spark, tables_dir), out, REPORT_AS_OF)
    return spark.read.parquet(paths["cleaned"])


def repair_and_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair ``order_events`` (writing its outputs), then run the five checks on the
    cleaned log as written.  The overall verdict is logged, at error level when it
    is FAIL; ``python -m logmend.cli repair-and-validate`` exits with status 1
    then."""
    out = fresh_dir(spark, "repair_and_validate")
    paths = run_clean_job(spark, order_events(spark, tables_dir), out, REPORT_AS_OF)
    cleaned = spark.read.parquet(paths["cleaned"]).withColumn(
        "timestamp", F.col("timestamp").cast("timestamp_ntz"))
    results = materialize(run_quality_checks(cleaned, REPORT_AS_OF), "checks")
    verdict = quality_verdict(results).first()
    level = logging.INFO if verdict["verdict"] == "PASS" else logging.ERROR
    logger.log(level, "quality verdict %s: %d of %d checks failed", verdict["verdict"],
               verdict["checks_failed"], verdict["checks_voting"])
    return results


REPAIR_AND_VALIDATE_SQL = CLEANED_LOG_SQL + f"""
, g AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE "timestamp" IS NULL) AS n_missing,
         count(*) FILTER (WHERE "timestamp" > {REPORT_AS_OF_SQL}) AS n_future,
         count(*) FILTER (WHERE resource IS NULL) AS n_null
  FROM cleaned_ts GROUP BY case_id, activity, "timestamp"
), t AS (
  SELECT coalesce(sum(n), 0)::BIGINT AS rows_, coalesce(sum(n_missing), 0)::BIGINT AS missing,
         coalesce(sum(n_future), 0)::BIGINT AS future, count(*) FILTER (WHERE n > 1)::BIGINT AS dups,
         coalesce(sum(n_null), 0)::BIGINT AS nulls
  FROM g
)
SELECT 'CHECK 1 - Missing Timestamps' AS check_name, missing AS issue_count,
       CAST(NULL AS DOUBLE) AS quality_score_pct, CASE WHEN missing = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM t
UNION ALL SELECT 'CHECK 2 - Future Timestamps', future, NULL, CASE WHEN future = 0 THEN 'PASS' ELSE 'FAIL' END FROM t
UNION ALL SELECT 'CHECK 3 - Duplicate Events', dups, NULL, CASE WHEN dups = 0 THEN 'PASS' ELSE 'FAIL' END FROM t
UNION ALL SELECT 'CHECK 4 - Null Resources', nulls, NULL, CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END FROM t
UNION ALL SELECT 'CHECK 5 - Overall Quality Score', NULL,
       round((1 - (missing + nulls) / rows_) * 100, 2),
       CASE WHEN round((1 - (missing + nulls) / rows_) * 100, 2) = 100.0 THEN 'PASS' ELSE 'FAIL' END FROM t
"""


def repair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repair counters of ``order_events``."""
    dirty = order_events(spark, tables_dir)
    cleaned = repair.clean_event_log(dirty.drop("issue_type", "loaded_at", "note"), REPORT_AS_OF)
    return repair_counters(dirty, cleaned)


REPAIR_REPORT_SQL = CLEANED_LOG_SQL + """
SELECT count(*)::BIGINT AS rows_loaded,
       count(issue_type)::BIGINT AS rows_flagged,
       count(*) FILTER (WHERE issue_type = 'MISSING_TIMESTAMP')::BIGINT AS missing_fixed,
       count(*) FILTER (WHERE issue_type = 'FUTURE_TIMESTAMP')::BIGINT AS future_fixed,
       count(*) FILTER (WHERE issue_type = 'NULL_RESOURCE')::BIGINT AS null_resources_fixed,
       count(*) FILTER (WHERE issue_type = 'WRONG_SEQUENCE')::BIGINT AS sequence_fixed,
       (count(*) - (SELECT count(*) FROM kept))::BIGINT AS duplicates_removed,
       (SELECT count(*) FROM cleaned)::BIGINT AS rows_saved
FROM order_events
"""


def audit_flagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled row of ``order_events`` as read, written as the audit table."""
    return write_output(repair.flagged_records(order_events(spark, tables_dir)),
                        fresh_dir(spark, "audit_flagged_records"), "audit")


AUDIT_FLAGGED_RECORDS_SQL = "SELECT * FROM order_events WHERE issue_type IS NOT NULL"


def null_future_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_events`` with every time after the cutoff blanked."""
    log = order_events(spark, tables_dir).drop("loaded_at", "note")
    return repair.null_future_timestamps(log, REPORT_AS_OF)


NULL_FUTURE_TIMESTAMPS_SQL = f"""
SELECT event_id, case_id, activity,
       CASE WHEN "timestamp" > {REPORT_AS_OF_SQL} THEN NULL ELSE "timestamp" END AS "timestamp",
       resource, channel, region, issue_type
FROM order_events
"""


def finalize_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_events`` in export shape, without repair."""
    return repair.finalize_event_log(order_events(spark, tables_dir))


FINALIZE_EVENT_LOG_SQL = """
SELECT event_id, case_id, activity, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp",
       resource, channel, region
FROM order_events
"""

_FILL_COLUMNS = ["event_id", "case_id", "activity", "timestamp", "resource", "issue_type"]


def fill_missing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing times filled with the case's latest time (future times included)."""
    log = order_events(spark, tables_dir).select(*_FILL_COLUMNS)
    return repair.fill_missing_timestamps(log)


FILL_MISSING_TIMESTAMPS_SQL = """
SELECT e.event_id, e.case_id, e.activity,
       CASE WHEN e."timestamp" IS NULL AND e.case_id IS NOT NULL THEN l.latest ELSE e."timestamp" END AS "timestamp",
       e.resource, e.issue_type
FROM order_events e
LEFT JOIN (SELECT case_id, max("timestamp") AS latest FROM order_events
           WHERE case_id IS NOT NULL GROUP BY case_id) l ON e.case_id = l.case_id
"""


def fill_missing_timestamps_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing times filled from the previous event by ``event_id``, else the next."""
    log = order_events(spark, tables_dir).select(*_FILL_COLUMNS)
    return ordered.fill_forward_backward(
        log, "case_id", [F.col("event_id")], F.col("event_id"), "timestamp"
    ).select(*_FILL_COLUMNS)


FILL_MISSING_TIMESTAMPS_ORDERED_SQL = """
WITH d AS (SELECT DISTINCT case_id, event_id, "timestamp" FROM order_events WHERE case_id IS NOT NULL),
f AS (
  SELECT case_id, event_id,
         coalesce("timestamp",
                  last("timestamp" IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY event_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  first("timestamp" IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY event_id
                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS filled
  FROM d
)
SELECT e.event_id, e.case_id, e.activity,
       CASE WHEN e.case_id IS NULL THEN e."timestamp" ELSE f.filled END AS "timestamp",
       e.resource, e.issue_type
FROM order_events e LEFT JOIN f ON e.case_id = f.case_id AND e.event_id = f.event_id
"""


def repair_future_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and future times set to the case's latest valid time."""
    log = order_events(spark, tables_dir).select(*_FILL_COLUMNS)
    return repair.repair_timestamps(log, REPORT_AS_OF).select(*_FILL_COLUMNS)


REPAIR_FUTURE_TIMESTAMPS_SQL = f"""
WITH v AS (SELECT *, CASE WHEN "timestamp" <= {REPORT_AS_OF_SQL} THEN "timestamp" END AS valid_ts
           FROM order_events)
SELECT v.event_id, v.case_id, v.activity,
       CASE WHEN v.valid_ts IS NOT NULL THEN v.valid_ts WHEN v.case_id IS NULL THEN NULL
            ELSE l.latest END AS "timestamp",
       v.resource, v.issue_type
FROM v LEFT JOIN (SELECT case_id, max(valid_ts) AS latest FROM v WHERE case_id IS NOT NULL
                  GROUP BY case_id) l ON v.case_id = l.case_id
"""


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (case, activity, time) key: the smallest ``event_id``."""
    log = order_events(spark, tables_dir).drop("loaded_at", "note")
    return repair.dedupe_events(log)


DEDUPE_EVENTS_SQL = """
SELECT event_id, case_id, activity, "timestamp", resource, channel, region, issue_type FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id, activity, "timestamp" ORDER BY event_id) AS rn
  FROM order_events) WHERE rn = 1
"""


def activity_resource_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commonest non-NULL resource of each activity over ``order_events``."""
    return repair.activity_resource_mode(order_events(spark, tables_dir).select("activity",
                                                                                 "resource"))


ACTIVITY_RESOURCE_MODE_SQL = """
WITH acts AS (SELECT DISTINCT activity FROM order_events),
pairs AS (SELECT activity, resource, count(*) AS n FROM order_events
          WHERE resource IS NOT NULL GROUP BY activity, resource),
best AS (SELECT activity, resource, n FROM (
           SELECT *, row_number() OVER (PARTITION BY activity ORDER BY n DESC, resource) AS r FROM pairs)
         WHERE r = 1)
SELECT a.activity, coalesce(b.resource, 'Unknown') AS mode_resource, coalesce(b.n, 0)::BIGINT AS n_rows
FROM acts a LEFT JOIN best b ON a.activity IS NOT DISTINCT FROM b.activity
"""


def impute_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL resources filled with the activity's mode over the whole table."""
    log = order_events(spark, tables_dir).select("event_id", "case_id", "activity", "resource",
                                                 "channel", "issue_type")
    return repair.impute_resources(log)


IMPUTE_RESOURCES_SQL = """
WITH pairs AS (SELECT activity, resource, count(*) AS n FROM order_events
               WHERE resource IS NOT NULL AND activity IS NOT NULL GROUP BY activity, resource),
best AS (SELECT activity, resource AS mode_resource FROM (
           SELECT *, row_number() OVER (PARTITION BY activity ORDER BY n DESC, resource) AS r FROM pairs)
         WHERE r = 1)
SELECT e.event_id, e.case_id, e.activity,
       CASE WHEN e.resource IS NULL AND e.activity IS NOT NULL
            THEN coalesce(b.mode_resource, 'Unknown') ELSE e.resource END AS resource,
       e.channel, e.issue_type
FROM order_events e LEFT JOIN best b ON e.activity = b.activity
"""


def sequence_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's events numbered by time (NULLs last), then ``event_id``."""
    log = order_events(spark, tables_dir).select("event_id", "case_id", "activity", "timestamp")
    return ordered.sequence_number(
        log, "case_id", [F.col("timestamp").asc_nulls_last(), F.col("event_id").asc()],
        [epoch_micros(F.col("timestamp")), F.col("event_id")],
    )


SEQUENCE_EVENTS_SQL = """
SELECT event_id, case_id, activity, "timestamp",
       row_number() OVER (PARTITION BY case_id ORDER BY "timestamp" ASC NULLS LAST, event_id) AS event_seq
FROM order_events
"""


def export_cleaned_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned ``order_events`` as CSV in the export layout to a fresh
    folder and return the files read back."""
    out = fresh_dir(spark, "export_cleaned_csv")
    cleaned = repair.clean_event_log(order_events(spark, tables_dir), REPORT_AS_OF)
    write_event_log_csv(cleaned, out)
    return read_event_log_csv(spark, out, parse_times=False, line_breaks=has_line_breaks(cleaned))


EXPORT_CLEANED_CSV_SQL = CLEANED_LOG_SQL + """
SELECT case_id, activity, "timestamp", resource, channel, region FROM cleaned
"""


def clean_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat the repair on its own output until a round changes nothing."""
    return repair.clean_until_stable(order_events(spark, tables_dir), REPORT_AS_OF)


def format_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamps of ``order_events`` as text to the second, never rounded up."""
    return order_events(spark, tables_dir).select(
        "event_id", format_ts_seconds(F.col("timestamp")).alias("ts_text"))


FORMAT_TIMESTAMPS_SQL = """
SELECT event_id, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS ts_text FROM order_events
"""
