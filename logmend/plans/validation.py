"""Validation jobs: the five quality checks, users' own checks and the verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmend.functions.timefmt import epoch_micros, ntz_literal
from logmend.operators import checks, ordered
from logmend.operators.detector import features, predict, train
from logmend.operators.lookup import bounded_broadcast
from logmend.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL
from logmend.session import materialize
from logmend.sources.tables import check_rules, order_events, process_steps

# Largest process template accepted for broadcasting.
MAX_TEMPLATE_ROWS = 100_000

_COUNT_CHECK_SQL = """
SELECT '{name}' AS check_name, count(*)::BIGINT AS issue_count,
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM order_events WHERE {predicate}
"""

CHECK_MISSING_TIMESTAMPS_SQL = _COUNT_CHECK_SQL.format(
    name="CHECK 1 - Missing Timestamps", predicate='"timestamp" IS NULL')
CHECK_FUTURE_TIMESTAMPS_SQL = _COUNT_CHECK_SQL.format(
    name="CHECK 2 - Future Timestamps", predicate=f'"timestamp" > {REPORT_AS_OF_SQL}')
CHECK_NULL_RESOURCES_SQL = _COUNT_CHECK_SQL.format(
    name="CHECK 4 - Null Resources", predicate="resource IS NULL")

CHECK_DUPLICATE_EVENTS_SQL = """
SELECT 'CHECK 3 - Duplicate Events' AS check_name, count(*)::BIGINT AS issue_count,
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM (SELECT case_id, activity, "timestamp" FROM order_events
      GROUP BY case_id, activity, "timestamp" HAVING count(*) > 1) d
"""

CHECK_QUALITY_SCORE_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE "timestamp" IS NULL)
                  + count(*) FILTER (WHERE resource IS NULL) AS cells FROM order_events)
SELECT 'CHECK 5 - Overall Quality Score' AS check_name,
       round((1 - cells / n) * 100, 2) AS quality_score_pct,
       CASE WHEN round((1 - cells / n) * 100, 2) = 100.0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM t
"""

DUPLICATE_EVENT_GROUPS_SQL = """
SELECT case_id, activity, "timestamp", count(*)::BIGINT AS cnt FROM order_events
GROUP BY case_id, activity, "timestamp" HAVING count(*) > 1
"""

_TOTALS_SQL = f"""
WITH g AS (
  SELECT {{by_cols}} count(*) AS n, count(*) FILTER (WHERE "timestamp" IS NULL) AS n_missing,
         count(*) FILTER (WHERE "timestamp" > {REPORT_AS_OF_SQL}) AS n_future,
         count(*) FILTER (WHERE resource IS NULL) AS n_null
  FROM {{source}} GROUP BY {{by_cols}} case_id, activity, "timestamp"
), t AS (
  SELECT {{by_cols}} coalesce(sum(n), 0)::BIGINT AS rows_, coalesce(sum(n_missing), 0)::BIGINT AS missing,
         coalesce(sum(n_future), 0)::BIGINT AS future, count(*) FILTER (WHERE n > 1)::BIGINT AS dups,
         coalesce(sum(n_null), 0)::BIGINT AS nulls
  FROM g {{group_by}}
)
"""

RUN_QUALITY_CHECKS_SQL = _TOTALS_SQL.format(by_cols="", source="order_events", group_by="") + """
SELECT 'CHECK 1 - Missing Timestamps' AS check_name, missing AS issue_count,
       CAST(NULL AS DOUBLE) AS quality_score_pct, CASE WHEN missing = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM t
UNION ALL SELECT 'CHECK 2 - Future Timestamps', future, NULL, CASE WHEN future = 0 THEN 'PASS' ELSE 'FAIL' END FROM t
UNION ALL SELECT 'CHECK 3 - Duplicate Events', dups, NULL, CASE WHEN dups = 0 THEN 'PASS' ELSE 'FAIL' END FROM t
UNION ALL SELECT 'CHECK 4 - Null Resources', nulls, NULL, CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END FROM t
UNION ALL SELECT 'CHECK 5 - Overall Quality Score', NULL,
       round((1 - (missing + nulls) / rows_) * 100, 2),
       CASE WHEN round((1 - (missing + nulls) / rows_) * 100, 2) = 100.0 THEN 'PASS' ELSE 'FAIL' END FROM t
"""

CHECK_RESULTS_BY_CHANNEL_SQL = _TOTALS_SQL.format(
    by_cols="channel,", source="order_events", group_by="GROUP BY channel") + """
SELECT channel, rows_ AS "rows", missing AS missing_timestamps, future AS future_timestamps,
       dups AS duplicate_keys, nulls AS null_resources,
       round((1 - (missing + nulls) / rows_) * 100, 2) AS quality_score_pct
FROM t
"""

DAILY_QUALITY_SCORE_SQL = f"""
SELECT CAST(loaded_at AS DATE) AS load_date, count(*)::BIGINT AS "rows",
       count(*) FILTER (WHERE "timestamp" IS NULL)::BIGINT AS missing_timestamps,
       count(*) FILTER (WHERE "timestamp" > {REPORT_AS_OF_SQL})::BIGINT AS future_timestamps,
       count(*) FILTER (WHERE resource IS NULL)::BIGINT AS null_resources,
       round((1 - (count(*) FILTER (WHERE "timestamp" IS NULL)
                   + count(*) FILTER (WHERE resource IS NULL)) / count(*)) * 100, 2) AS quality_score_pct
FROM order_events GROUP BY CAST(loaded_at AS DATE)
"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_events(spark, tables_dir)


def check_missing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_missing_timestamps(_log(spark, tables_dir))


def check_future_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_future_timestamps(_log(spark, tables_dir), REPORT_AS_OF)


def check_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_duplicate_events(_log(spark, tables_dir))


def check_null_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_null_resources(_log(spark, tables_dir))


def check_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_quality_score(_log(spark, tables_dir))


def duplicate_event_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_event_groups(_log(spark, tables_dir))


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five checks on ``order_events`` as read, from one pass."""
    return checks.run_quality_checks(_log(spark, tables_dir), REPORT_AS_OF)


def check_results_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_results_by_channel(_log(spark, tables_dir), REPORT_AS_OF)


def daily_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counters and score of the rows loaded on each calendar day."""
    log = _log(spark, tables_dir)
    cutoff = ntz_literal(REPORT_AS_OF)
    ts = F.col("timestamp")
    agg = log.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("missing_timestamps"),
        F.count_if(ts > cutoff).alias("future_timestamps"),
        F.count_if(F.col("resource").isNull()).alias("null_resources"),
    )
    return agg.withColumn("quality_score_pct", checks.quality_score(
        F.col("rows"), F.col("missing_timestamps") + F.col("null_resources")))


def _rules(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    # The rule table holds users' SQL statements; each must be analysed on the
    # driver, so its (small, hand-written) rows are read there.
    return [(r["check_name"], r["sql_text"])
            for r in check_rules(spark, tables_dir).orderBy("check_name").collect()]


def run_custom_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' SQL checks from ``check_rules`` against ``order_events`` as ``event_log``."""
    return checks.run_custom_checks(spark, _log(spark, tables_dir), _rules(spark, tables_dir))


def quality_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict over the five checks and the users' checks on ``order_events``."""
    log = _log(spark, tables_dir)
    built_in = checks.run_quality_checks(log, REPORT_AS_OF)
    custom = checks.run_custom_checks(spark, log, _rules(spark, tables_dir))
    return checks.quality_verdict(built_in, custom)


def query_event_log(spark: SparkSession, tables_dir: str,
                    sql: str = "SELECT channel, count(*) AS events FROM event_log GROUP BY channel"
                    ) -> DataFrame:
    """Expose ``order_events`` as ``event_log`` and run a statement on it."""
    return checks.query_event_log(spark, _log(spark, tables_dir), sql)


def sequence_conformance(log: DataFrame, template: DataFrame,
                         max_template_rows: int = MAX_TEMPLATE_ROWS) -> DataFrame:
    """Cases whose activity sequence differs from their channel's template.

    Copies of an event count once.  The observed sequence is the
    case's activities by time (NULLs last), then ``event_id``.  Instead of
    gathering each case's sequence, every event is numbered within its case
    (balanced for huge cases) and compared with the template steps of that
    number; a case conforms when it has as many events as the template and
    every one matches.
    """
    rows, gathered = ordered.gather_cases(
        log.select("event_id", "case_id", "activity", "timestamp", "channel")
        .where(F.col("case_id").isNotNull()), ["case_id"])
    events = rows.dropDuplicates()
    case = [ordered.CASE_HASH, "case_id"]
    order = [F.col("timestamp").asc_nulls_last(), F.col("event_id").asc()]
    if gathered:
        numbered = events.withColumn("_seq", F.row_number().over(Window.partitionBy(*case).orderBy(*order)))
    else:
        numbered = ordered.sequence_number(
            events, "case_id", order, [epoch_micros(F.col("timestamp")), F.col("event_id")], out="_seq")
    # Steps are numbered by their order, so gaps in ``step_no`` do not matter.
    steps = template.select(
        F.col("channel").alias("_t_channel"), F.col("activity").alias("_expected"),
        F.row_number().over(Window.partitionBy("channel").orderBy("step_no"))
        .cast("bigint").alias("_t_step"))
    lengths = template.groupBy("channel").agg(F.count(F.lit(1)).alias("_template_len"))
    steps_b = bounded_broadcast(steps, max_template_rows)
    lengths_b = bounded_broadcast(lengths, max_template_rows)
    # Matches are counted against every channel's template, so the events need not learn
    # their case's channel: only one row per case and channel meets the case table.
    matches = numbered.join(
        steps_b if steps_b is not None else steps,
        (F.col("_seq") == F.col("_t_step")) & (F.col("activity") == F.col("_expected")),
    ).groupBy(*case, "_t_channel").agg(F.count(F.lit(1)).alias("_matches")).select(
        F.col("case_id").alias("_m_case"), "_t_channel", "_matches")
    cases = events.groupBy(*case).agg(
        F.min("channel").alias("channel"), F.count(F.lit(1)).alias("n_events"))
    per_case = cases.join(
        matches, (F.col("case_id") == F.col("_m_case")) & (F.col("channel") == F.col("_t_channel")),
        "left").withColumn("_matches", F.coalesce("_matches", F.lit(0)))
    out = per_case.join(lengths_b if lengths_b is not None else lengths, "channel", "left")
    conforms = (F.coalesce(F.col("_template_len"), F.lit(0)) == F.col("n_events")) & (
        F.col("_matches") == F.col("n_events"))
    return out.select("case_id", "channel", F.col("n_events").cast("bigint"),
                      conforms.alias("conforms"))


def sequence_conformance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence_conformance(_log(spark, tables_dir), process_steps(spark, tables_dir))


SEQUENCE_CONFORMANCE_CHECK_SQL = """
WITH ev AS (SELECT DISTINCT event_id, case_id, activity, "timestamp", channel FROM order_events
            WHERE case_id IS NOT NULL),
obs AS (SELECT case_id, min(channel) AS channel,
               list(activity ORDER BY "timestamp" ASC NULLS LAST, event_id) AS observed
        FROM ev GROUP BY case_id),
exp AS (SELECT channel, list(activity ORDER BY step_no) AS expected FROM process_steps GROUP BY channel)
SELECT o.case_id, o.channel, len(o.observed)::BIGINT AS n_events,
       coalesce(len(o.observed) = len(e.expected)
                AND list_bool_and(list_transform(range(1, len(o.observed) + 1),
                    lambda i: coalesce(o.observed[i] = e.expected[i], false))), false) AS conforms
FROM obs o LEFT JOIN exp e ON o.channel = e.channel
"""


def issue_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn fault labels from ``order_events`` and flag each of its rows with the
    likely fault, labels hidden."""
    log = _log(spark, tables_dir).select("event_id", "case_id", "activity", "timestamp",
                                         "resource", "channel", "issue_type")
    featured = materialize(features(log, REPORT_AS_OF), "features")
    model = train(featured)
    flagged = predict(featured.drop("issue_type"), model)
    return flagged.select("event_id", "case_id", "activity", "predicted_issue", "confidence")
