"""Jobs that recover what a log lost: activity names, exported values, the trail of repairs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.operators import activities, backfill, changes
from logmend.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL, write_output
from logmend.plans.landing import INGEST_EVENT_CSV_SQL
from logmend.plans.repair import CLEANED_LOG_SQL
from logmend.session import fresh_dir
from logmend.sources import landing
from logmend.sources.tables import landing_lines, order_events, process_steps

logger = logging.getLogger(__name__)


def restore_activity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put renamed events of ``order_events`` right by the template.

    Writes the whole log with the restored names, replays of an event once, and the number of
    events restored; returns the names before and after.
    """
    out = fresh_dir(spark, "restore_activity_names")
    log = order_events(spark, tables_dir).dropDuplicates(["event_id"])
    written = write_output(
        activities.restore_activity_names(log, process_steps(spark, tables_dir)), out, "log")
    report = write_output(written.agg(F.count("*").alias("events"),
                                      F.count_if("restored").alias("restored")), out, "report")
    logger.info("restored activity names: %s", report.first().asDict())
    return written.select("event_id", "case_id", "activity_read", "activity", "restored")


RESTORE_ACTIVITY_NAMES_SQL = """
WITH e AS (SELECT DISTINCT event_id, case_id, activity, resource, channel FROM order_events),
performed AS (SELECT channel, resource, min(activity) AS only_activity FROM process_steps
              GROUP BY channel, resource HAVING count(DISTINCT activity) = 1),
r AS (
  SELECT e.*, CASE WHEN e.resource IS NULL OR EXISTS (
                     SELECT 1 FROM process_steps s
                     WHERE s.activity = e.activity AND s.resource = e.resource)
                   THEN e.activity ELSE coalesce(p.only_activity, e.activity) END AS result
  FROM e LEFT JOIN performed p ON p.channel = e.channel AND p.resource = e.resource
)
SELECT event_id, case_id, activity AS activity_read, result AS activity,
       activity IS DISTINCT FROM result AS restored
FROM r
"""


def repair_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that the repair of ``order_events`` changes and every event it removes."""
    found = changes.repair_changes(order_events(spark, tables_dir), REPORT_AS_OF)
    return write_output(found, fresh_dir(spark, "repair_change_log"), "changes")


REPAIR_CHANGE_LOG_SQL = CLEANED_LOG_SQL + """
, e AS (SELECT DISTINCT event_id, case_id, activity, new_ts, "timestamp", resource, issue_type FROM repaired),
both_rows AS (
  SELECT e.event_id, e.case_id, e.issue_type, strftime(e."timestamp", '%Y-%m-%d %H:%M:%S') AS old_ts,
         c."timestamp" AS new_text, e.resource AS old_resource, c.resource AS new_resource
  FROM e JOIN cleaned c ON c.event_id = e.event_id
)
SELECT event_id, case_id, issue_type, 'TIMESTAMP' AS change, old_ts AS old_value, new_text AS new_value
FROM both_rows WHERE old_ts IS DISTINCT FROM new_text
UNION ALL
SELECT event_id, case_id, issue_type, 'RESOURCE', old_resource, new_resource
FROM both_rows WHERE old_resource IS DISTINCT FROM new_resource
UNION ALL
SELECT e.event_id, e.case_id, e.issue_type, 'REMOVED', NULL, CAST(k.event_id AS VARCHAR)
FROM e JOIN kept k ON e.case_id IS NOT DISTINCT FROM k.case_id
  AND e.activity IS NOT DISTINCT FROM k.activity AND e.new_ts IS NOT DISTINCT FROM k.new_ts
WHERE e.event_id <> k.event_id
"""


def backfill_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_events`` completed from the store systems' exports in ``landing_lines``.

    Writes the completed log and the number of events by source.
    """
    out = fresh_dir(spark, "backfill_from_exports")
    exports = landing.ingest_event_csv(landing_lines(spark, tables_dir))
    completed = write_output(backfill.backfill_from_exports(
        order_events(spark, tables_dir), exports, REPORT_AS_OF), out, "log")
    report = write_output(completed.groupBy("source").agg(F.count("*").alias("events")), out, "report")
    logger.info("events by source: %s", {r.source: r.events for r in report.collect()})
    return completed


BACKFILL_FROM_EXPORTS_SQL = f"""
WITH ingested AS ({INGEST_EVENT_CSV_SQL}),
missing AS (
  SELECT file_name, line_no, "timestamp",
         CASE WHEN case_id NOT IN ('NA', 'NULL') THEN case_id END AS case_id,
         CASE WHEN activity NOT IN ('NA', 'NULL') THEN activity END AS activity,
         CASE WHEN resource NOT IN ('NA', 'NULL') THEN resource END AS resource,
         CASE WHEN channel NOT IN ('NA', 'NULL') THEN channel END AS channel,
         CASE WHEN region NOT IN ('NA', 'NULL') THEN region END AS region
  FROM ingested
),
x AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, activity ORDER BY "timestamp", file_name, line_no) AS rn
    FROM missing WHERE case_id IS NOT NULL AND activity IS NOT NULL AND "timestamp" <= {REPORT_AS_OF_SQL})
  WHERE rn = 1
),
e AS (SELECT DISTINCT event_id, case_id, activity, "timestamp", resource, channel, region FROM order_events),
f AS (
  SELECT e.*, CASE WHEN e."timestamp" <= {REPORT_AS_OF_SQL} THEN e."timestamp"
                   ELSE coalesce(x."timestamp", e."timestamp") END AS new_ts,
         coalesce(e.resource, x.resource) AS new_resource
  FROM e LEFT JOIN x ON e.case_id = x.case_id AND e.activity = x.activity
)
SELECT event_id, case_id, activity, new_ts AS "timestamp", new_resource AS resource, channel, region,
       CASE WHEN new_ts IS DISTINCT FROM "timestamp" OR new_resource IS DISTINCT FROM resource
            THEN 'FILLED' ELSE 'LOG' END AS source
FROM f
UNION ALL
SELECT NULL, case_id, activity, "timestamp", resource, channel, region, 'ADDED' FROM x
WHERE NOT EXISTS (SELECT 1 FROM order_events o WHERE o.case_id = x.case_id AND o.activity = x.activity)
"""
