"""Process reports: totals, channel mix, cycle times, variants and process maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.operators import graph, metrics
from logmend.plans.repair import CLEANED_LOG_SQL, cleaned_log
from logmend.sources.tables import order_events


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_events(spark, tables_dir)


def _cleaned_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned log, read from its written table (see ``cleaned_log``)."""
    return cleaned_log(spark, tables_dir)


def log_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.log_totals(_raw(spark, tables_dir))


LOG_TOTALS_SQL = """
SELECT count(*)::BIGINT AS events, count(DISTINCT case_id)::BIGINT AS cases FROM order_events
"""


def distinct_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.distinct_cases(_raw(spark, tables_dir))


DISTINCT_CASES_SQL = "SELECT DISTINCT case_id FROM order_events"


def channel_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.channel_event_counts(_raw(spark, tables_dir))


CHANNEL_EVENT_COUNTS_SQL = """
SELECT channel, count(*)::BIGINT AS events FROM order_events WHERE channel IS NOT NULL
GROUP BY channel ORDER BY events DESC, channel
"""


def issue_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.issue_type_counts(_raw(spark, tables_dir))


ISSUE_TYPE_COUNTS_SQL = """
SELECT issue_type, count(*)::BIGINT AS "rows" FROM order_events
GROUP BY issue_type ORDER BY "rows" DESC, issue_type NULLS LAST
"""


def approx_cases_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_cases_per_channel(_raw(spark, tables_dir))


def activity_resource_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.activity_resource_counts(_raw(spark, tables_dir))


ACTIVITY_RESOURCE_COUNTS_SQL = """
SELECT activity, resource, count(*)::BIGINT AS "rows",
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY activity) AS share_pct
FROM order_events GROUP BY activity, resource
"""


def channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.channel_summary(cleaned_log(spark, tables_dir))


CHANNEL_SUMMARY_SQL = CLEANED_LOG_SQL + """
SELECT channel, count(DISTINCT case_id)::BIGINT AS total_orders, count(*)::BIGINT AS total_events,
       round(count(*) / nullif(count(DISTINCT case_id), 0), 1) AS avg_events_per_order
FROM cleaned GROUP BY channel ORDER BY total_orders DESC, channel
"""


def channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.channel_share(cleaned_log(spark, tables_dir))


CHANNEL_SHARE_SQL = CLEANED_LOG_SQL + """
, o AS (SELECT channel, count(DISTINCT case_id)::BIGINT AS orders FROM cleaned
        WHERE channel IS NOT NULL GROUP BY channel)
SELECT channel, orders, 100.0 * orders / (SELECT sum(orders) FROM o) AS share_pct FROM o
"""


def most_used_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.most_used_channel(cleaned_log(spark, tables_dir))


MOST_USED_CHANNEL_SQL = CLEANED_LOG_SQL + """
SELECT channel, count(DISTINCT case_id)::BIGINT AS orders FROM cleaned
WHERE channel IS NOT NULL GROUP BY channel ORDER BY orders DESC, channel LIMIT 1
"""


def avg_cycle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.avg_cycle_time(cleaned_log(spark, tables_dir))


_SPANS_SQL = """
, spans AS (
  SELECT case_id{by}, (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 / 3600.0 AS h
  FROM cleaned_ts WHERE case_id IS NOT NULL GROUP BY case_id{by} HAVING count("timestamp") > 0
)
"""

AVG_CYCLE_TIME_SQL = CLEANED_LOG_SQL + _SPANS_SQL.format(by="") + """
SELECT count(*)::BIGINT AS cases, avg(h) AS avg_cycle_hours FROM spans
"""


def cycle_time_by_channel_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cycle_time_by_channel_region(cleaned_log(spark, tables_dir))


CYCLE_TIME_BY_CHANNEL_REGION_SQL = CLEANED_LOG_SQL + _SPANS_SQL.format(by=", channel, region") + """
SELECT channel, region, count(*)::BIGINT AS cases, avg(h) AS avg_hours, min(h) AS min_hours,
       max(h) AS max_hours
FROM spans GROUP BY channel, region
"""


def cycle_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cycle_time_quantiles(cleaned_log(spark, tables_dir))


def case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.case_summary(cleaned_log(spark, tables_dir))


CASE_SUMMARY_SQL = CLEANED_LOG_SQL + """
SELECT case_id, min(channel) AS channel, count(*)::BIGINT AS events,
       count(DISTINCT activity)::BIGINT AS activities,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 / 3600.0 AS cycle_hours
FROM cleaned_ts WHERE case_id IS NOT NULL GROUP BY case_id
"""


def trace_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.trace_variants(cleaned_log(spark, tables_dir))


TRACE_VARIANTS_SQL = CLEANED_LOG_SQL + """
, v AS (
  SELECT case_id, list(activity ORDER BY "timestamp" ASC NULLS LAST, event_id) AS variant,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 / 3600.0 AS h
  FROM cleaned_ts WHERE case_id IS NOT NULL GROUP BY case_id
)
SELECT variant, count(*)::BIGINT AS cases, 100.0 * count(*) / (SELECT count(*) FROM v) AS share_pct,
       avg(h) AS avg_cycle_hours
FROM v GROUP BY variant
"""


def daily_channel_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_channel_volume(cleaned_log(spark, tables_dir))


DAILY_CHANNEL_VOLUME_SQL = CLEANED_LOG_SQL + """
SELECT CAST("timestamp" AS DATE) AS day, channel, count(*)::BIGINT AS events,
       count(DISTINCT case_id)::BIGINT AS cases
FROM cleaned_ts WHERE "timestamp" IS NOT NULL GROUP BY CAST("timestamp" AS DATE), channel
"""


def process_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.process_map(_cleaned_once(spark, tables_dir))


_PAIRS_SQL = """
, pairs AS (
  SELECT {by}case_id, activity AS source,
         lead(activity) OVER w AS target,
         (epoch_us(lead("timestamp") OVER w) - epoch_us("timestamp")) / 1e6 AS gap,
         lead(event_id) OVER w AS next_id
  FROM cleaned_ts WHERE case_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY case_id{by_tail} ORDER BY "timestamp", event_id)
)
"""

PROCESS_MAP_SQL = CLEANED_LOG_SQL + _PAIRS_SQL.format(by="", by_tail="") + """
SELECT source, target, count(*)::BIGINT AS transitions, count(DISTINCT case_id)::BIGINT AS cases,
       avg(gap) AS avg_seconds
FROM pairs WHERE next_id IS NOT NULL GROUP BY source, target
"""


def process_map_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.process_map(_cleaned_once(spark, tables_dir), by=["channel"])


PROCESS_MAP_BY_CHANNEL_SQL = CLEANED_LOG_SQL + _PAIRS_SQL.format(by="channel, ",
                                                                 by_tail=", channel") + """
SELECT channel, source, target, count(*)::BIGINT AS transitions,
       count(DISTINCT case_id)::BIGINT AS cases, avg(gap) AS avg_seconds
FROM pairs WHERE next_id IS NOT NULL GROUP BY channel, source, target
"""


def activity_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest hop counts between activities over the cleaned log's process map."""
    edges = metrics.process_map(_cleaned_once(spark, tables_dir)).where(
        F.col("source").isNotNull() & F.col("target").isNotNull()
    ).select("source", "target")
    return graph.reachability(edges)


ACTIVITY_REACHABILITY_SQL = CLEANED_LOG_SQL.replace("WITH", "WITH RECURSIVE", 1) + _PAIRS_SQL.format(by="", by_tail="") + """
, edges AS (SELECT DISTINCT source, target FROM pairs
            WHERE next_id IS NOT NULL AND source IS NOT NULL AND target IS NOT NULL),
paths AS (
  SELECT source, target, 1 AS hops FROM edges
  UNION
  SELECT p.source, e.target, p.hops + 1 FROM paths p JOIN edges e ON p.target = e.source
  WHERE p.hops < (SELECT count(*) FROM edges)
)
SELECT source, target, min(hops)::INTEGER AS hops FROM paths GROUP BY source, target
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per channel and delay between event time and load time."""
    return metrics.late_arrival_report(_raw(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT channel, (epoch_us(loaded_at) - epoch_us("timestamp")) / 3.6e9 AS h, "timestamp" FROM order_events
)
SELECT channel,
       CASE WHEN "timestamp" IS NULL THEN 'no timestamp'
            WHEN h < 0 THEN 'loaded before its time'
            WHEN h >= 720 THEN '30 days or more'
            WHEN h >= 168 THEN '7 to 30 days'
            WHEN h >= 24 THEN '1 to 7 days'
            WHEN h >= 1 THEN '1 to 24 hours'
            ELSE 'under 1 hour' END AS delay_bucket,
       count(*)::BIGINT AS "rows",
       max(CASE WHEN h >= 0 THEN h END) AS max_delay_hours
FROM d GROUP BY ALL
"""


def resource_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource spellings differing only in case or spaces, with the proposed one."""
    return metrics.resource_spellings(_raw(spark, tables_dir))


RESOURCE_SPELLINGS_SQL = r"""
WITH s AS (
  SELECT lower(regexp_replace(resource, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g')) AS normalized,
         resource AS spelling, count(*)::BIGINT AS "rows"
  FROM order_events WHERE resource IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT normalized, spelling AS canonical FROM (
    SELECT *, row_number() OVER (PARTITION BY normalized ORDER BY "rows" DESC, spelling) AS r,
           count(*) OVER (PARTITION BY normalized) AS variants FROM s)
  WHERE r = 1 AND variants > 1
)
SELECT s.normalized, s.spelling, s."rows", b.canonical FROM s JOIN b USING (normalized)
"""
